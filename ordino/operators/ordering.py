"""Total, partial, secondary and bucketed sorts, and exact global positions.

The central operator is :func:`add_position`: the dense 1-based place of each
row in a total order, without a task that sees all rows. Spark sorts the rows
into as many key ranges as there are shuffle partitions, and the sorted rows
are written once, each with its range and its place there. The sizes of the
ranges before it (one number per range) then make that place global. One very
large group of equal keys is spread over many ranges as long as the key list
ends with a unique column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordino.operators.keys import SortKey, normalize, sort_columns
from ordino.session import scratch_path

_RANGE, _PLACE = "__range", "__place"
# monotonically_increasing_id() holds the partition above these bits and the row's place below.
_PLACE_BITS = 33


def write_ranges(df: DataFrame, keys: Sequence[SortKey], partitions: int | None = None) -> DataFrame:
    """``df`` sorted into ascending key ranges and written once under the checkpoint
    directory, with the range (``__range``) and 0-based place in it (``__place``)."""
    columns = sort_columns(keys)
    ranges = df.repartitionByRange(partitions, *columns) if partitions else df.repartitionByRange(*columns)
    path = scratch_path(df.sparkSession, "ranges")
    ranges.sortWithinPartitions(*columns).withColumn(_PLACE, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path).select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.shiftright(_PLACE, _PLACE_BITS).alias(_RANGE),
        F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias(_PLACE),
    )


def add_position(
    df: DataFrame,
    keys: Sequence[SortKey],
    pos_col: str = "pos",
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based place of each row in the order of ``keys``.

    With ``weight`` the result is the running sum of that column instead of a
    row count (the last row of a value holds the cumulative total). End the
    keys with a unique column to make the place of every row deterministic.
    """
    return _number(write_ranges(df, keys, partitions), pos_col, weight).drop(_RANGE, _PLACE)


def _number(ranges: DataFrame, pos_col: str, weight: str | None = None) -> DataFrame:
    size = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    offsets = ranges.groupBy(_RANGE).agg(size.alias("__size")).select(
        _RANGE, F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset")
    )
    inside = F.col(_PLACE) + 1
    if weight:
        inside = F.sum(weight).over(Window.partitionBy(_RANGE).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, 0))
    return (
        ranges.withColumn(pos_col, inside)
        .join(F.broadcast(offsets), _RANGE)
        .withColumn(pos_col, (F.col("__offset") + F.coalesce(pos_col, F.lit(0))).cast("bigint"))
        .drop("__offset")
    )


def add_group_position(
    df: DataFrame,
    groups: Sequence[str],
    keys: Sequence[SortKey],
    pos_col: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """1-based place of each row within its group, in the order of ``keys``.

    Rows are numbered within their group and key range. Only a group that goes
    on from the range before needs the number of its earlier rows: one group
    in each range at most, so that table is as small as the list of ranges.
    """
    ranges = write_ranges(df, [*groups, *normalize(keys)], partitions)
    starts = ranges.groupBy(_RANGE, *groups).agg(F.min(_PLACE).alias("__start"), F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(*groups).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.withColumn("__before", F.sum("__size").over(earlier)).where("__before > 0").select(_RANGE, "__before", F.lit(0).alias("__start"))
    inside = Window.partitionBy(_RANGE, *groups).orderBy(_PLACE)
    numbered = ranges.withColumn(pos_col, F.row_number().over(inside))
    first = F.col(_PLACE) - F.col(pos_col) + 1  # where the row's group starts in its range
    return (
        numbered.withColumn("__start", first)
        .join(F.broadcast(carried), [_RANGE, "__start"], "left")
        .withColumn(pos_col, (F.col(pos_col) + F.coalesce("__before", F.lit(0))).cast("bigint"))
        .select(*[F.col(f"`{c}`") for c in df.columns if c != pos_col], pos_col)
    )


def sort_by_keys(df: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    """One global order (range-partitioned exchange, then a local sort)."""
    return df.orderBy(*sort_columns(keys))


def total_order_sort(
    df: DataFrame,
    keys: Sequence[SortKey],
    bucket: Column,
    bucket_col: str = "bucket",
    pos_col: str = "pos",
    **kwargs,
) -> DataFrame:
    """Ordered buckets plus exact global places.

    ``bucket`` must be order-preserving for ``keys`` (a range bucket), so the
    places rise with the bucket number: bucket 0 holds the first range.
    """
    return add_position(df.withColumn(bucket_col, bucket), keys, pos_col, **kwargs)


def partial_sort(
    df: DataFrame, shard: Column, keys: Sequence[SortKey], shard_col: str = "shard", pos_col: str = "pos", **kwargs
) -> DataFrame:
    """Assign a shard and order rows inside it only; no order across shards."""
    return add_group_position(df.withColumn(shard_col, shard), [shard_col], keys, pos_col, **kwargs)


def secondary_sort(df: DataFrame, groups: Sequence[str], keys: Sequence[SortKey], pos_col: str = "pos", **kwargs) -> DataFrame:
    """Keep each group together and number its rows in the order of ``keys``."""
    return add_group_position(df, groups, keys, pos_col, **kwargs)


def bucketed_sort(
    df: DataFrame, label: Column, keys: Sequence[SortKey], label_col: str = "label", pos_col: str = "pos", **kwargs
) -> DataFrame:
    """Disjoint labelled ranges, each numbered by ``keys``; partition order is open."""
    return add_group_position(df.withColumn(label_col, label), [label_col], keys, pos_col, **kwargs)


def write_bucketed_parts(df: DataFrame, path: str, label_col: str, keys: Sequence[SortKey], line: Column) -> None:
    """One sorted file per label, in a folder ``<label_col>=<label>`` per label."""
    (
        df.repartition(F.col(label_col))
        .sortWithinPartitions(F.col(label_col), *sort_columns(keys))
        .select(F.col(label_col), line.alias("value"))
        .write.mode("overwrite")
        .partitionBy(label_col)
        .text(path)
    )


def order_partitions(df: DataFrame, part_col: str, key_col: str) -> DataFrame:
    """Order sorted runs by their first key: ``part, head_key, n, part_rank``.

    One summary row per run is ranked, so the window only ever sees as many
    rows as there are runs.
    """
    runs = df.groupBy(part_col).agg(F.min(key_col).alias("head_key"), F.count(F.lit(1)).alias("n"))
    return runs.withColumn(
        "part_rank", F.row_number().over(Window.orderBy(F.col("head_key"), F.col(part_col))).cast("int")
    ).withColumnRenamed(part_col, "part")


def check_total_order(df: DataFrame, bucket: Column, key_col: str, bucket_col: str = "bucket") -> DataFrame:
    """Audit a bucketing: ``bucket, first_key, last_key, ok`` per bucket.

    ``ok`` holds when, with buckets ordered by their first key, a bucket starts
    after the previous bucket ends; a bucketing keeps the total order when
    every row is ok.
    """
    summary = df.withColumn(bucket_col, bucket).groupBy(bucket_col).agg(
        F.min(key_col).alias("first_key"), F.max(key_col).alias("last_key")
    )
    prev = F.lag("last_key").over(Window.orderBy("first_key", bucket_col))
    return summary.withColumn("ok", F.coalesce(F.col("first_key") > prev, F.lit(True)))


def rebalance(df: DataFrame, n: int, part_col: str = "part") -> DataFrame:
    """The same rows spread round-robin over ``n`` partitions, tagged by partition."""
    return df.repartition(n).withColumn(part_col, F.spark_partition_id())
