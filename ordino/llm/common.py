"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordino.session import scratch_path


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint directory
    and read it back, so that later steps neither recompute it nor depend on
    the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select(*columns)
