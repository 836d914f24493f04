"""Table profile and preview, as DataFrames rather than printed text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, type and the table's row count.

    The count is one distributed aggregate; the schema comes from the plan.
    """
    count = df.agg(F.count(F.lit(1)).alias("n")).first().n
    rows = [(i + 1, f.name, f.dataType.simpleString(), count)
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, row_count bigint")


def table_preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``keys`` order (a top-n, not a full sort)."""
    return df.orderBy(*keys).limit(n)
