"""Writing a job's side tables next to its main result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir


def write_outputs(spark: SparkSession, job: str, tables: dict[str, DataFrame], out_dir: str | None = None) -> str:
    """Write each side table as Parquet under ``out_dir`` (default: a fresh folder of the job); returns the folder."""
    base = out_dir or work_dir(spark, job)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    return base
