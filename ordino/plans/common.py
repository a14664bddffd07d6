"""Helpers shared by the named jobs: output folders, side outputs, materialising."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ordino.session import scratch_path

log = logging.getLogger("ordino")


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder for this run under the checkpoint dir."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def set_aside(bad: DataFrame, path: str) -> int:
    """Write rejected rows to ``path`` (Parquet) and return how many there were."""
    bad.write.mode("overwrite").parquet(path)
    n = bad.sparkSession.read.parquet(path).count()
    log.info("set aside %d rows at %s", n, path)
    return n


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: a durable cut of the lineage.

    Later passes (sampling, counting, numbering) then scan the written table
    instead of recomputing the plan, and a lost executor costs a re-read,
    not a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
