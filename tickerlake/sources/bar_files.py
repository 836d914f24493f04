"""Landed price files, loaded day by day with broken lines set aside.

Vendors deliver one folder per day, ``day=yyyy-MM-dd``, with a bar to a line, as a JSON
object or as comma-separated values.  Each line is judged by itself in the one scan that
also types it, so a broken line costs neither its day nor its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerlake import schemas
from tickerlake.functions.json import is_json_object, strict_fields

_BROKEN = "_broken"
_SCHEMA = StructType([*schemas.PRICE_BARS.fields, StructField(_BROKEN, StringType())])
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN, "dateFormat": "yyyy-MM-dd"}
CSV_HEADER = ",".join(schemas.PRICE_BARS.names)


def typed_json(line: str) -> tuple[Column, Column]:
    """The bar of a JSON line, and whether column ``bar`` holding it came from a good one.

    A good line is exactly one object whose fields, where present, have their types.
    """
    bar = F.from_json(line, _SCHEMA, _OPTIONS | {"allowNonNumericNumbers": "false"})
    fields = F.struct(*(F.col("bar")[name].alias(name) for name in schemas.PRICE_BARS.names))
    strict = strict_fields(F.col(line), fields, schemas.PRICE_BARS)
    as_typed = F.forall(F.array(*(
        strict[name].isNotNull() | F.col("bar")[name].isNull() for name in schemas.PRICE_BARS.names)),
        lambda same: same)
    return bar, is_json_object(F.col(line)) & F.col("bar")[_BROKEN].isNull() & as_typed


def typed_csv(line: str) -> tuple[Column, Column]:
    """As ``typed_json``, for comma-separated values in the order of the columns."""
    ddl = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in _SCHEMA)
    return F.from_csv(line, ddl, _OPTIONS), F.col("bar")[_BROKEN].isNull()


def load_bar_files(spark: SparkSession, landed: str, loaded: str, fmt: str = "json") -> None:
    """Write the bars and the rejects of the landed files below the new folder ``loaded``.

    Both come from one pass over the files.  Empty lines count as broken, headers of CSV
    files as no line.  The day is that of the folder; the bar keeps its own date.
    """
    lines = spark.read.schema("value string, day date").text(landed)
    if fmt == "csv":
        lines = lines.filter(F.col("value") != CSV_HEADER)
    bar, good = (typed_csv if fmt == "csv" else typed_json)("value")
    # A one-row generator keeps the parse from being repeated for every use of the bar.
    judged = lines.select("value", "day", F.inline(F.array(F.struct(bar.alias("bar"))))).select(
        "value", "day", "bar", F.coalesce(good, F.lit(False)).alias("good"))
    (judged.select(
        F.when(F.col("good"), "bars").otherwise("rejects").alias("table"), "day",
        *(F.when(F.col("good"), F.col("bar")[name]).alias(name) for name in schemas.PRICE_BARS.names),
        F.when(~F.col("good"), F.col("value")).alias("line"))
     .write.partitionBy("table", "day").parquet(loaded))


def _stored(spark: SparkSession, loaded: str, table: str, columns: str) -> DataFrame:
    return (spark.read.schema(f"{columns}, table string, day date").parquet(loaded)
            .where(F.col("table") == table).drop("table"))


def loaded_bars(spark: SparkSession, loaded: str) -> DataFrame:
    """The typed bars of the good lines, with the ``day`` of their file."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PRICE_BARS)
    return _stored(spark, loaded, "bars", columns)


def bar_rejects(spark: SparkSession, loaded: str) -> DataFrame:
    """The broken lines as they landed: ``line, day``."""
    return _stored(spark, loaded, "rejects", "line string")


def load_report(bars: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per day: lines, good and broken ones, and the volume of the good ones."""
    rows = bars.select("day", "volume", F.lit(1).alias("good")).unionByName(
        rejects.select("day", F.lit(None).cast("long").alias("volume"), F.lit(0).alias("good")))
    return rows.groupBy(F.col("day").alias("date")).agg(
        F.count("*").alias("lines"), F.sum("good").alias("loaded"),
        F.sum(1 - F.col("good")).alias("rejected"), F.sum("volume").alias("volume"))
