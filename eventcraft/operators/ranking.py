"""Skew-safe numbering of rows within groups.

``row_number() over (partition by key order by ...)`` sends every row of a
key to one task.  That is fine for near-unique keys such as event ids, but
the NULL key and any reused id can hold a large share of all rows.  Rows of
such hot groups are instead numbered with a distributed global sort: the
range-partitioned sort spreads one group over many tasks, and each row's
number is its position inside its task plus the count of same-key rows in
earlier tasks.  The per-task summary has at most (tasks + hot keys) rows, so
it is broadcast safely.

A key that occurs once needs no sorting at all.  Its row gets number 1 where it
is, so only the rows of repeated keys are shuffled.  These are stored first, as
finding hot keys and sorting read them several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.session import written

_POSITION_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits
# A group with a smaller share of the rows than this is left to one task, so there are at most 100,000 hot keys.
HOT_SHARE = 1e-5
# Up to this many repeated keys are sent to every executor (about 40 bytes each); more are joined as Spark sees fit.
BROADCAST_KEYS = 5_000_000


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Hashes of the non-NULL keys that occur more than once, as ``_hash``; a collision only adds one."""
    hashes = df.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("_hash"))
    return few_keys(hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))


def shared_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Hashes of the non-NULL keys that both tables hold, as ``_hash``; a collision only adds one."""
    sides = [df.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("_hash"), F.lit(side).alias("_side"))
             for side, df in enumerate((left, right))]
    found = sides[0].unionAll(sides[1]).groupBy("_hash").agg(F.min("_side").alias("_low"), F.max("_side").alias("_high"))
    return few_keys(found.where("_low < _high").select("_hash"))


def few_keys(keys: DataFrame) -> DataFrame:
    """``keys`` stored, and sent to every executor when joined unless there are more than ``BROADCAST_KEYS``."""
    found = written(keys, "keys")
    return F.broadcast(found) if found.count() <= BROADCAST_KEYS else found


def find_hot_keys(
    df: DataFrame,
    key: str,
    hot_rows: int,
    sample_fraction: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """Non-null keys estimated, from a row sample, to hold ``hot_rows`` rows and ``HOT_SHARE`` of all rows.

    Only routing depends on this estimate, never the result: a missed hot
    key is still numbered exactly by the window path.  The share bounds the
    number of keys returned, and so the broadcast.
    """
    fraction = min(1.0, max(sample_fraction, 0.0))
    sampled = df.where(F.col(key).isNotNull()).select(key)
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=seed)
    share = sampled.select(F.count(F.lit(1)) * HOT_SHARE).scalar()
    threshold = F.greatest(F.lit(max(1.0, hot_rows * fraction)), share)
    return (
        sampled.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_sampled"))
        .where(F.col("_sampled") >= threshold)
        .select(key)
    )


def number_within_groups(
    df: DataFrame,
    key: str,
    order: list[Column],
    name: str = "row_num",
    hot_rows: int = 1_000_000,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of equal ``key``, in ``order``.

    All NULL keys form one group.  Groups that are NULL or estimated to hold
    at least ``hot_rows`` rows are numbered by the distributed sort; other
    repeated keys by a window partitioned on ``key``.
    """
    columns = df.columns
    repeated = repeated_keys(df, key)
    hashed = df.withColumn("_hash", F.xxhash64(key))
    single = hashed.where(F.col(key).isNotNull()).join(repeated, "_hash", "left_anti")
    several = written(rows_to_number(df, key, repeated), "repeated-rows")

    hot = written(find_hot_keys(several, key, hot_rows, sample_fraction), "hot-keys").withColumn("_hot", F.lit(True))
    flagged = several.join(F.broadcast(hot), on=key, how="left")
    is_hot = F.col(key).isNull() | F.col("_hot").isNotNull()

    cold = flagged.where(~is_hot).select(*columns)
    window = Window.partitionBy(key).orderBy(*order)
    cold_numbered = cold.withColumn(name, F.row_number().over(window).cast("bigint"))

    hot_numbered = sequential_numbers(flagged.where(is_hot).select(*columns), key, order, name)
    return single.select(*columns, F.lit(1).cast("bigint").alias(name)).unionByName(cold_numbered).unionByName(hot_numbered)


def rows_to_number(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """Rows whose key is NULL or among the hashes ``repeated``, found in one pass over ``df``.

    NULL keys match nothing, so their rows are spread by all their values in case the join shuffles.
    """
    known = F.col(key).isNotNull()
    hashed = df.withColumn("_hash", F.when(known, F.xxhash64(key)).otherwise(F.xxhash64(*df.columns)))
    marked = hashed.join(repeated.withColumn("_repeated", F.lit(True)), "_hash", "left")
    return marked.where(~known | F.col("_repeated").isNotNull()).select(*df.columns)


def sequential_numbers(df: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """Number rows within each key by a global range-partitioned sort.

    The sorted, position-tagged rows are written to the shared folder, so the
    positions are fixed before they are joined with the per-task summary; a lost
    executor then cannot renumber them.
    """
    columns = df.columns
    tagged = df.orderBy(F.col(key).asc_nulls_first(), *order).select(
        *columns,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)).alias("_pos"),
    )
    tagged = written(tagged, "numbered-rows")
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        tagged.groupBy("_pid", key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select(F.col("_pid").alias("_s_pid"), F.col(key).alias("_s_key"), "_first", "_before")
    )
    joined = tagged.join(
        F.broadcast(summary),
        (tagged["_pid"] == summary["_s_pid"]) & tagged[key].eqNullSafe(summary["_s_key"]),
    )
    number = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return joined.select(*columns, number.alias(name))
