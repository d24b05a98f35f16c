"""Session helpers: a configured SparkSession and the shared storage root."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "keelson.warehouse.dir"
# Version of the stored table layout; a layout change gets a new root instead of mixing with old files.
STORE_LAYOUT_VERSION = 5


def build_session(master: str = "local[*]", app_name: str = "keelson", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    Arrow for pandas UDFs, dynamic partition overwrite, RocksDB streaming
    state, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Streaming state (message keys kept for all time) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All timestamps in the data model are UTC; text without an offset means UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``keelson.warehouse.dir`` when set, else from the session's
    ``spark.checkpoint.dir`` (or the context's checkpoint directory). There is
    no machine-local fallback: a job that must persist data fails clearly when
    the cluster names no shared folder.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or keelson.warehouse.dir)")
    return root.rstrip("/") + "/keelson"


def dataset_root(spark: SparkSession, input_dir: str) -> str:
    """Storage root for the tables derived from one input folder.

    Each input folder gets its own stable root, so re-running a job over the
    same input overwrites its own partitions instead of adding copies.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(input_dir)
    file_system = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    digest = hashlib.sha1(file_system.makeQualified(path).toString().encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/warehouse-v{STORE_LAYOUT_VERSION}-{digest}"
