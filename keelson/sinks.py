"""Table locations and replay-safe writers.

Every write replaces exactly the partitions its input touches (dynamic
partition overwrite), and every partition path ends in the load (or batch) id,
so repeating a load rewrites its own files and never adds copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import dataset_root


@dataclass(frozen=True)
class Store:
    """Locations of the landed files, keyed tables, ledger and marks of one dataset."""

    root: str

    @classmethod
    def for_input(cls, spark: SparkSession, base: str) -> "Store":
        return cls(dataset_root(spark, base))

    def landing(self, service: str, name: str) -> str:
        return f"{self.root}/landing/{service}/{name.lower()}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def dead_letters(self, service: str, name: str) -> str:
        return f"{self.root}/dead_letter/{service}/{name.lower()}"

    def ledger(self, service: str | None = None, name: str | None = None) -> str:
        """The load ledger, or one object's part of it (so a sync lists only its own loads)."""
        path = f"{self.root}/ledger/loads"
        if service is not None:
            path += f"/service={service}"
            if name is not None:
                path += f"/object_name={name}"
        return path

    def chain_outcomes(self) -> str:
        return f"{self.root}/ledger/chains"

    def resumed_chains(self) -> str:
        return f"{self.root}/ledger/resumed_chains"

    def marks(self, service: str) -> str:
        return f"{self.root}/sync_state/{service}"

    def compacted(self, name: str, generation: str) -> str:
        return f"{self.root}/compacted/{name}/{generation}"

    def stream(self, name: str) -> str:
        return f"{self.root}/stream/{name}"


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df``, replacing only the partitions present in it.

    The ``rebalance`` hint lets AQE size the write tasks: rows of one output
    partition are gathered into few files, and a skewed partition (one large
    tenant's load) is split across several tasks instead of one.
    """
    df = df.hint("rebalance", *partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
     .format(fmt).save(path))


def overwrite_partition(df: DataFrame, path: str, name: str) -> None:
    """Write ``df``, whose rows all have one value of ``name``, replacing only that partition.

    Nothing needs to be gathered, so rows are not moved and every task writes its own share.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(name).parquet(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole derived table (a dimension or a mark table recomputed from its inputs)."""
    df.hint("rebalance").write.mode("overwrite").format(fmt).save(path)


def read_table(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table under its declared schema (partition columns included)."""
    return spark.read.schema(ddl).format(fmt).load(path)


def _located(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _located(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath, fs = _located(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def empty_if_missing(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """A stored table, or a typed empty table when its source never ran."""
    if path_exists(spark, path):
        return read_table(spark, path, ddl, fmt)
    return spark.createDataFrame([], ddl)


def with_loaded_at(df: DataFrame) -> DataFrame:
    return df.withColumn("loaded_at", F.current_timestamp())
