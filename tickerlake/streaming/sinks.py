"""Table targets for streaming loaders.

* ``CatalogTable`` -- a Spark SQL table stored as Parquet at a given location,
  created with column types and constraints when missing.  Streams write to
  it through Spark's file sink, whose commit log makes each micro-batch land
  exactly once.
* ``JdbcTable`` -- a table in an external database; executors write each batch to a
  staging table, from which one transaction adds it.
* ``UpsertTable`` -- a Parquet table of one current row per key, into which each
  micro-batch merges the rows it changed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class CatalogTable:
    name: str
    location: str
    columns_ddl: str

    def ensure(self, spark: SparkSession) -> None:
        """Create the table if it is missing (existing data is kept)."""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns_ddl}) "
                  f"USING parquet LOCATION '{self.location}'")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass
class JdbcTable:
    """An external SQL table; ``url`` and credentials come from the caller."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    create_column_types: str | None = None
    create_statement: str | None = None
    batch_size: int = 10000

    @property
    def staging(self) -> str:
        """Table that takes a batch before its rows are moved; one writer at a time uses it."""
        return f"{self.table}_staging"

    def connect(self, spark: SparkSession):
        """A connection of the Spark driver's JVM to the database."""
        jvm = spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"])
        settings = jvm.java.util.Properties()
        for key, value in self.properties.items():
            settings.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, settings)

    def transact(self, spark: SparkSession, statements: list[str]) -> None:
        """Run all statements in one transaction; if one fails, none has an effect."""
        connection = self.connect(spark)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def ensure(self, spark: SparkSession, create_statement: str) -> None:
        """Create the table by its own ``create_statement``, or else by the given one.

        ``{table}`` in the statement stands for the table's name.
        """
        self.transact(spark, [(self.create_statement or create_statement).format(table=self.table)])

    def fill_staging(self, df: DataFrame) -> None:
        """Write the rows to the staging table in place of what it held."""
        writer = (df.write.format("jdbc").mode("overwrite")
                  .option("url", self.url).option("dbtable", self.staging)
                  .option("batchsize", str(self.batch_size))
                  .options(**self.properties))
        if self.create_column_types:
            writer = writer.option("createTableColumnTypes", self.create_column_types)
        writer.save()

    def append(self, df: DataFrame) -> None:
        """Add the rows at once: readers see all of them or none.

        The executors' writes commit one by one, so they go to the staging table; a single
        transaction moves the rows from there.  What a broken run leaves is replaced by
        the next one.
        """
        self.fill_staging(df)
        columns = ", ".join(df.columns)
        self.transact(df.sparkSession, [
            f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {self.staging}",
            f"DROP TABLE {self.staging}"])

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows whose message (source partition and offset) is not stored yet.

        A batch can be stored and yet be tried again, when the stream stops before it
        notes the batch as done.  Only the stored places within the batch's range of
        offsets are read.
        """
        first, last = df.agg(F.min("source_offset"), F.max("source_offset")).first()
        if first is None:
            return
        place = ["source_partition", "source_offset"]
        stored = self.read(df.sparkSession).where(F.col("source_offset").between(first, last))
        self.append(df.join(stored.select(*place), place, "left_anti").select(*df.columns))

    def read(self, spark: SparkSession) -> DataFrame:
        return (spark.read.format("jdbc").option("url", self.url)
                .option("dbtable", self.table).options(**self.properties).load())


@dataclass
class UpsertTable:
    """Parquet table of one current row per key, partitioned by the month of ``date``.

    ``columns_ddl`` names its columns, ``date`` among them and among the ``keys``, which
    are never null.
    """

    path: str
    keys: list[str]
    columns_ddl: str

    MONTH = "month"

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self._stored(spark).drop(self.MONTH)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{self.columns_ddl}, {self.MONTH} string").parquet(self.path)

    def ensure(self, spark: SparkSession) -> None:
        """Create the table if it is missing (existing data is kept)."""
        (spark.createDataFrame([], f"{self.columns_ddl}, {self.MONTH} string")
         .write.mode("append").partitionBy(self.MONTH).parquet(self.path))

    def merge(self, changes: DataFrame, batch_id: int, staging: str) -> None:
        """Replace the rows whose keys are in ``changes`` and add the new ones.

        Only the months of the changes are read and written back.  The merged months are
        written to ``staging`` first: a batch that fails while it replaces them and is
        tried again takes them from there, not from a table that may have lost some.
        ``staging`` belongs to one checkpoint, like the batch ids.
        """
        spark, folder = changes.sparkSession, f"{staging}/{batch_id}"
        hadoop = spark._jvm.org.apache.hadoop.fs
        path = hadoop.Path(folder)
        files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        repeated = files.exists(hadoop.Path(f"{folder}/merged/_SUCCESS"))
        if not repeated:
            fresh = changes.withColumn(self.MONTH, F.date_format("date", "yyyy-MM"))
            # Written once, as every use would run the batch's aggregation again.
            fresh.write.mode("overwrite").parquet(f"{folder}/changes")
            fresh = spark.read.schema(fresh.schema).parquet(f"{folder}/changes")
            stored = self._stored(spark).join(fresh.select(self.MONTH).distinct(), self.MONTH,
                                              "left_semi")
            kept = stored.join(fresh.select(*self.keys), self.keys, "left_anti")
            (kept.unionByName(fresh).hint("rebalance", F.col(self.MONTH))
             .write.mode("overwrite").parquet(f"{folder}/merged"))
        (spark.read.schema(self._stored(spark).schema).parquet(f"{folder}/merged")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.MONTH).parquet(self.path))
        if not repeated:  # what an earlier run has written is left to it
            files.delete(path, True)
