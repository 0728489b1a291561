"""Steps of long jobs, each stored before the next begins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import ensure_checkpoint_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(step: DataFrame) -> DataFrame:
    """Write a step as Parquet below the shared checkpoint folder, read it back, and free the disk that its shuffles took.

    Unlike a checkpoint, the files tell the planner how large a step is and let
    later steps read single columns. The setting that frees shuffle files at the
    end of a query holds only here; Spark reads it when a DataFrame is made,
    hence the new one.
    """
    spark = step.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/step-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        step.select("*").write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(step.schema).parquet(path)
