"""Readers for the landed Parquet tables.

Every table lives at ``<data_dir>/<name>.parquet``.  Readers pass an explicit
schema, so a drifting file fails loudly instead of changing column types, and
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, path: str, schema: StructType,
                fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """A landed table in any file format (Parquet, CSV, JSON lines), schema fixed.

    With an explicit schema nothing is inferred, so a drifting file fails or
    yields nulls instead of changing column types; malformed CSV/JSON lines
    are kept with null fields (permissive mode).
    """
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        # Keep symbols exactly as landed: 'QRVX ' is not 'QRVX'.
        reader = (reader.option("header", "true")
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "PERMISSIVE")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked-symbol dictionary: ``ord int, ticker string, company string``."""
    return read_table(spark, data_dir, "tickers", schemas.TICKERS)


def read_tickers_json(spark: SparkSession, path: str) -> DataFrame:
    """Load a dictionary stored as one JSON object ``{symbol: company, ...}``.

    Entries keep their file order as ``ord``.  The whole file is one record,
    so it is read with ``wholetext`` and exploded by position.
    """
    text = spark.read.text(path, wholetext=True)
    entries = text.select(
        F.from_json("value", "map<string,string>").alias("m"))
    # map_entries keeps the insertion order of the JSON object.
    return (entries
            .select(F.posexplode(F.map_entries("m")).alias("ord", "e"))
            .select(F.col("ord").cast("int").alias("ord"),
                    F.col("e.key").alias("ticker"),
                    F.col("e.value").alias("company")))


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment valences: ``token string, valence double``."""
    return read_table(spark, data_dir, "lexicon", schemas.LEXICON)


def read_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars", schemas.PRICE_BARS)


def read_close_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    # One column per ticker, so the schema comes from the file itself.
    return read_table(spark, data_dir, "close_downloads")


def read_forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_posts", schemas.FORUM_POSTS)


def read_forum_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments", schemas.FORUM_COMMENTS)


def read_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_messages", schemas.MESSAGE_ENVELOPE)


def read_sentiment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_messages", schemas.MESSAGE_ENVELOPE)
