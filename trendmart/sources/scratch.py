"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trendmart.session import is_local
from trendmart.sources import filesystem

# Writer options that skip the _SUCCESS marker, for output that is only read after the write has returned.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused location under ``spark.checkpoint.dir``, which lasts as long as the application."""
    return f"{_get_application_temp_dir(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet in the checkpoint directory and reading it back.

    Besides truncating lineage, this gives the planner an actual size instead of an estimate, so the table is
    broadcast only if it really is small. ``partition_by`` enables partition pruning on that column.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        filesystem.create_temp_directory(spark, f"file:{tempfile.gettempdir()}")
    )
    return sc.getCheckpointDir()


@cache
def _get_application_temp_dir(spark: SparkSession, shared_folder: str) -> str:
    return filesystem.create_temp_directory(spark, shared_folder)
