"""Where jobs keep what they write: a folder under the cluster's shared
checkpoint directory (``spark.checkpoint.dir``), never a machine-local path."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session's configuration."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it as Parquet to a fresh folder under the
    shared checkpoint directory and return the table read back.

    This cuts the lineage like a checkpoint, but the input is computed a
    single time (an unpersisted ``checkpoint()`` computes it twice) and later
    reads get column pruning and pushed filters. Values computed from row
    positions become plain columns, so they stay fixed if executors are lost."""
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, with no rows if nothing was stored there yet
    or a first write stopped before it was committed.

    The limit tells Spark that there are no rows, so it skips what only meets them."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


class Scratch:
    """Stored intermediates of one computation, deleted when its ``with`` block ends.

    Nothing that outlives the block may still read them: its results are collected or
    stored by then. A table that a returned DataFrame reads goes through
    ``materialize`` instead."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def __enter__(self) -> Scratch:
        return self

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = job_folder(self.spark, name)
        self.folders.append(path)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def __exit__(self, *error) -> None:
        jvm = self.spark.sparkContext._jvm
        for folder in self.folders:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.folders = []
