"""Appending to a database table at once; a stand-in takes the place of the database."""

import re

import pytest

from tickerlake.streaming.sinks import JdbcTable


class Database:
    """Tables as lists of rows; statements take effect on commit."""

    def __init__(self):
        self.tables, self.pending, self.fail_on, self.closed = {}, [], None, 0

    def setAutoCommit(self, on):
        assert on is False

    def createStatement(self):
        return self

    def execute(self, statement):
        if self.fail_on and self.fail_on in statement:
            raise RuntimeError("made-up failure")
        self.pending.append(statement)

    def commit(self):
        for statement in self.pending:
            if made := re.match(r"CREATE TABLE IF NOT EXISTS (\w+)", statement):
                self.tables.setdefault(made[1], [])
            elif moved := re.match(r"INSERT INTO (\w+) \(k, v\) SELECT k, v FROM (\w+)$", statement):
                self.tables[moved[1]] += self.tables[moved[2]]
            else:
                del self.tables[re.fullmatch(r"DROP TABLE (\w+)", statement)[1]]
        self.pending = []

    def rollback(self):
        self.pending = []

    def close(self):
        self.closed += 1


class Table(JdbcTable):
    database, rows_before_failure = None, None

    def connect(self, spark):
        return self.database

    def fill_staging(self, df):
        rows = [tuple(row) for row in df.collect()]
        self.database.tables[self.staging] = rows[:self.rows_before_failure]
        if self.rows_before_failure is not None:
            raise RuntimeError("made-up failure of an executor")


def test_a_failed_batch_shows_no_rows(spark):
    table = Table("jdbc:made-up://nowhere", "quotes")
    table.database = database = Database()
    table.ensure(spark, "CREATE TABLE IF NOT EXISTS {table} (id SERIAL PRIMARY KEY, k INTEGER, v TEXT)")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    table.rows_before_failure = 2                       # fails while executors write
    with pytest.raises(RuntimeError):
        table.append(batch)
    assert database.tables["quotes"] == []
    table.rows_before_failure = None
    for statement in ("INSERT", "DROP"):                # fails within the transaction
        database.fail_on = statement
        with pytest.raises(RuntimeError):
            table.append(batch)
        assert database.tables["quotes"] == []
    database.fail_on = None
    table.append(batch)
    assert sorted(database.tables["quotes"]) == [(1, "a"), (2, "b"), (3, "c")]
    assert set(database.tables) == {"quotes"} and database.closed == 4


def test_own_create_statement_comes_first(spark):
    table = Table("jdbc:made-up://nowhere", "moods", create_statement="CREATE TABLE IF NOT EXISTS {table} (k INT)")
    table.database = Database()
    table.ensure(spark, "not used")
    assert table.database.tables == {"moods": []}
