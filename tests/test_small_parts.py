"""Dictionary from JSON, profiles, previews, ordering and object-store settings."""

import json
import os

from pyspark.sql import functions as F

from tickerlake.__main__ import jobs
from tickerlake.functions.time import as_utc
from tickerlake.operators.dictionary import TickerDictionary, company_name_lookup
from tickerlake.operators.prices import order_quotes
from tickerlake.operators.profile import table_preview, table_profile
from tickerlake.session import object_store_conf
from tickerlake.sources import read_tickers_json


def test_dictionary_from_json_keeps_file_order(spark, scratch_dir):
    # Made-up dictionary, deliberately not in alphabetical order.
    entries = {"ZZZ": "Zeta Corp", "AAA": "Alpha Inc", "B-B": "Beta & Co", "ÖK": "Öre Kraft"}
    path = os.path.join(scratch_dir, "stocks.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(entries, f, ensure_ascii=False, indent=2)
    rows = read_tickers_json(spark, path).orderBy("ord").collect()
    assert [(r.ord, r.ticker, r.company) for r in rows] == \
        [(i, k, v) for i, (k, v) in enumerate(entries.items())]
    d = TickerDictionary.load(read_tickers_json(spark, path))
    assert d.symbols == list(entries)


def test_profile_and_preview(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    prof = table_profile(df).orderBy("position").collect()
    assert [(r.position, r.column_name, r.data_type, r.row_count) for r in prof] == \
        [(1, "k", "int", 3), (2, "v", "string", 3)]
    assert [r.k for r in table_preview(df, ["k"], 2).collect()] == [1, 2]


def test_order_quotes(spark):
    d = TickerDictionary.load(spark.createDataFrame(
        [(0, "B", "b"), (1, "A", "a")], "ord int, ticker string, company string"))
    import datetime as dt
    q = spark.createDataFrame([("A", dt.date(2024, 1, 2)), ("A", dt.date(2024, 1, 1)),
                               ("B", dt.date(2024, 1, 1))], "ticker string, date date")
    assert [(r.ticker, r.date.day) for r in order_quotes(q, d).collect()] == \
        [("B", 1), ("A", 1), ("A", 2)]


def test_object_store_conf_has_path_style():
    # Made-up endpoint and credentials for the test.
    conf = object_store_conf("http://store:9000", "key", "secret")
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"


def test_command_line_lists_every_job_and_runs_one(sf001, scratch_dir):
    import subprocess
    import sys
    from tickerlake.__main__ import jobs
    names = set(jobs())
    assert {"daily_price_changes", "daily_stock_sentiment", "quotes_to_sql",
            "comment_thread_depth"} <= names
    out = os.path.join(scratch_dir, "out")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "tickerlake", "company_name_lookup", sf001, out,
                    "--master", "local[2]"], check=True, cwd=root, timeout=300,
                   capture_output=True)
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_landed_tables_in_other_formats_give_the_same_quotes(spark, sf001, scratch_dir):
    from tickerlake import schemas
    from tickerlake.operators import prices as pops
    from tickerlake.sources import read_landed, read_price_bars, read_tickers
    bars = read_price_bars(spark, sf001)
    d = TickerDictionary.load(read_tickers(spark, sf001))
    want = sorted(pops.daily_price_changes(bars, d).collect())
    for fmt in ("csv", "json"):
        path = os.path.join(scratch_dir, fmt)
        (bars.write.format(fmt).option("header", "true")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .save(path))
        again = read_landed(spark, path, schemas.PRICE_BARS, fmt)
        assert sorted(pops.daily_price_changes(again, d).collect()) == want


def test_one_row_per_company_name_whatever_its_case(spark):
    tickers = spark.createDataFrame([(0, "A", "ΟΔΟΣ"), (1, "B", "οδοσ"), (2, "C", "οδος")],
                                    "ord int, ticker string, company string")
    assert [tuple(row) for row in company_name_lookup(tickers).collect()] == [("οδοσ", "A", 0)]


def test_times_without_a_zone_are_utc(spark):
    frame = spark.sql("SELECT TIMESTAMP_NTZ'2024-07-01 12:00:00' AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = frame.select(F.unix_timestamp(as_utc("t")).alias("s"), as_utc("t").alias("t"))
        assert row.schema["t"].dataType.simpleString() == "timestamp"
        assert row.first().s == 1719835200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
