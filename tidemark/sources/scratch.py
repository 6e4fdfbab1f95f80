"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """The name of a new folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _get_context_checkpoint_dir(
        spark
    )
    return f"{root.rstrip('/')}/tidemark-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = new_scratch_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_context_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()
