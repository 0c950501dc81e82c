"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from mastlake.sources.storage import OwnedFolder, StoragePath


def _shared_folder(spark: SparkSession) -> StoragePath:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return StoragePath(spark, checkpoint_dir)
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mastlake-"))
    return StoragePath(spark, sc.getCheckpointDir())


def scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = OwnedFolder(_shared_folder(spark).qualified(), "scratch")
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual data size instead of an estimate.
    """
    spark = df.sparkSession
    path = str(scratch_folder(spark) / "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
