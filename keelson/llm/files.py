"""Files that tasks write and read themselves, in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from keelson.session import shared_root


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder name that no earlier run has used, under the session's shared folder."""
    return f"{shared_root(spark)}/llm/{kind}-{uuid.uuid4().hex}"


def written(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps restart from the files, not from the source."""
    spark = df.sparkSession
    path = new_folder(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (``file:``, ``hdfs:``, ``s3:``, ``gs:``) or of an absolute path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def attempt_name(prefix: str) -> str:
    """A file name of one task attempt, so that a repeated task never writes into another attempt's file."""
    return f"{prefix}-{uuid.uuid4().hex}"
