"""Session construction and the shared folder used for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the package relies on: UTC session time so that
# calendar days never move, and adaptive execution so that shuffle partition
# counts and skewed joins are re-planned at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tickerlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  In a
    local session where it is unset, a fresh folder is created under the
    system temporary directory and registered, so tests and single-machine
    runs work without configuration.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running checkpointed jobs on a cluster")
    root = tempfile.mkdtemp(prefix="tickerlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def keep_stream_state_on_disk(spark: SparkSession) -> None:
    """Let streaming queries started from now on keep their state in RocksDB.

    Its files lie on the executors' disks, so state may outgrow their memory, and a
    checkpoint stores only what a micro-batch changed.  Settings that the session already
    has stay; a restarted query goes on with the store of its checkpoint.
    """
    store = "spark.sql.streaming.stateStore"
    for key, value in {
        f"{store}.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def object_store_conf(endpoint: str, access_key: str, secret_key: str,
                      path_style: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible store (``s3a://`` paths).

    Pass the result as ``build_session(conf=...)``; credentials always come
    from the caller.  Needs ``hadoop-aws`` on the classpath.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
