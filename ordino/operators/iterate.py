"""Durable state for iterative jobs.

Each round's state is written as a Parquet table ``<root>/round=<k>`` and read
back before the next round. That cuts the lineage (plans do not grow with
the round count), survives lost executors (a round is re-read, never
recomputed from round 0), and lets a stopped job resume from its last
complete round: a round counts only when Spark's ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordino.session import scratch_path


class RoundStore:
    """Per-round tables of one iterative run under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "rounds"):
        self.spark = spark
        self.root = (root or scratch_path(spark, name)).rstrip("/")

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def path(self, k: int) -> str:
        return f"{self.root}/round={k:05d}"

    def save(self, k: int, df: DataFrame) -> DataFrame:
        """Write round ``k`` and return it read back from storage."""
        df.write.mode("overwrite").parquet(self.path(k))
        return self.spark.read.schema(df.schema).parquet(self.path(k))

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a fixed input of the run (edges, vertices) once and read it back."""
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def last_complete(self) -> int | None:
        """The highest round whose write finished, or None."""
        fs, root = self._fs_path(self.root)
        if not fs.exists(root):
            return None
        best = None
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("round="):
                continue
            k = int(name.split("=", 1)[1])
            fs2, marker = self._fs_path(f"{self.path(k)}/_SUCCESS")
            if fs2.exists(marker) and (best is None or k > best):
                best = k
        return best

    def load(self, k: int) -> DataFrame:
        return self.spark.read.parquet(self.path(k))

    def load_rounds(self, rounds: Iterable[int], schema: StructType) -> DataFrame:
        """The rows of several rounds, each read from its own folder."""
        return self.spark.read.schema(schema).parquet(*[self.path(k) for k in rounds])
