"""Intermediate tables of a job, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import fresh_work_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder under ``spark.checkpoint.dir`` for the tables of one run.

    Writing a step's result cuts its lineage: a lost executor costs only the
    tasks that read the table, and the step's shuffle files go once it is done.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = fresh_work_dir(spark, label)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet table ``name`` and return the table."""
        before = self.spark.conf.get(_CLEAN_UP)
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.parquet(f"{self.root}/{name}")
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete table ``name``, which this run has written and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
