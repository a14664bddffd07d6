"""From raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet and read again, and
returns documents with all their columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordino.llm.decontamination import drop_contaminated
from ordino.llm.near_duplicates import keep_one_of_each
from ordino.llm.packing import pack
from ordino.llm.quality import keep_clean
from ordino.llm.secrets import redact
from ordino.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents judged to be junk."""
    return keep_clean(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets within texts."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of balanced cost."""
    return pack(docs)


STAGES = [
    ("quality", quality),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
