"""Surrogate keys and dimension lookups.

``number_rows`` gives dense ids 1..n in a chosen order without moving all
rows to one task: rows are range-partitioned and sorted, each partition
counts its rows, and a running sum over the (tiny) per-partition counts gives
each partition its first id. The sorted rows are checkpointed to the shared
work folder first, so that a lost executor cannot renumber part of them.

``lookup`` is a many-to-one left join that never changes the row count: the
dimension side is reduced to one id per natural key and broadcast only after
its size has been counted.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.session import stage

# A dimension or map with at most this many rows is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], id_col: str, id_type: str = "long",
                keep: list[str] | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n in ``order`` (ties in any order).

    ``keep`` names the columns to return, where some only serve the order.
    """
    spark = df.sparkSession
    keep = keep or df.columns
    # Partition and place in it are both read from one stored number.
    staged = stage(df.orderBy(*order).select(*keep, F.monotonically_increasing_id().alias("_wl_mid")), "numbered")
    part = F.shiftright("_wl_mid", _ROW_BITS)
    # One small row per partition reaches the driver.
    parts = sorted(tuple(r) for r in staged.groupBy(part.alias("_wl_part")).count().collect())
    firsts = accumulate((n for _, n in parts), initial=0)
    offsets = spark.createDataFrame([(part, first) for (part, _), first in zip(parts, firsts)], "_wl_part long, _wl_off long")
    seq = F.col("_wl_mid") - F.shiftleft("_wl_part", _ROW_BITS)
    return (staged.withColumn("_wl_part", part).join(F.broadcast(offsets), "_wl_part")
            .select((F.col("_wl_off") + seq + 1).cast(id_type).alias(id_col), *keep))


def rank_within(df: DataFrame, groups: list[str], value: str, descending: bool = True,
                nulls_first: bool = False, rank_col: str = "rank") -> DataFrame:
    """SQL ``RANK()`` over ``value`` within ``groups``, without moving a group to one task.

    Rows are numbered in (groups, value) order with ``number_rows``; a row's
    rank is the first position of its value minus the first position of its
    group, plus one, so ties share a rank and the next rank skips.
    """
    v = F.col(value)
    v_order = (v.desc_nulls_first() if nulls_first else v.desc_nulls_last()) if descending else \
        (v.asc_nulls_first() if nulls_first else v.asc_nulls_last())
    numbered = number_rows(df, [F.col(g).asc_nulls_last() for g in groups] + [v_order], "_wl_rankpos")
    first_of_value = numbered.groupBy(*groups, value).agg(F.min("_wl_rankpos").alias("_wl_vpos"))
    first_of_group = numbered.groupBy(*groups).agg(F.min("_wl_rankpos").alias("_wl_gpos"))
    keys = groups + [value]
    out = numbered.alias("n").join(first_of_value.alias("v"),
                                   [F.col(f"n.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys])
    if groups:
        out = out.join(first_of_group.alias("g"), [F.col(f"n.{k}").eqNullSafe(F.col(f"g.{k}")) for k in groups])
        base = F.col("g._wl_gpos")
    else:
        base = F.lit(1)
    return out.select(*[F.col(f"n.{c}") for c in df.columns],
                      (F.col("v._wl_vpos") - base + 1).alias(rank_col))


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Count a side to prove it can be broadcast."""
    return df.count() <= max_rows


class KeyMap:
    """One id per natural key, and whether it is small enough to broadcast."""

    def __init__(self, dim: DataFrame, key: str, id_col: str, small: bool | None = None,
                 max_rows: int = BROADCAST_MAX_ROWS):
        self.key = key
        self.id_col = id_col
        # A repeated natural key keeps its smallest id, so a lookup never multiplies rows.
        self.df = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(id_col).alias(id_col))
        # A map has at most as many rows as its dimension, whose size may already be known.
        self.small = is_small(self.df, max_rows) if small is None else small


def lookup(df: DataFrame, source: Column, kmap: KeyMap, out_col: str | None = None) -> DataFrame:
    """Left join ``df`` to a key map on ``source == key``.

    A miss (or a NULL source) gives a NULL id; the row count never changes.
    """
    out_col = out_col or kmap.id_col
    m = kmap.df.select(F.col(kmap.key).alias("_wl_key"), F.col(kmap.id_col).alias(out_col))
    if kmap.small:
        m = F.broadcast(m)
    return (df.withColumn("_wl_src", source)
            .join(m, F.col("_wl_src") == F.col("_wl_key"), "left")
            .drop("_wl_src", "_wl_key"))


def dim_join(df: DataFrame, dim: DataFrame, on: str, small: bool, how: str = "inner") -> DataFrame:
    """Fact-to-dimension equi-join, broadcasting the dimension when proven small."""
    return df.join(F.broadcast(dim) if small else dim, on, how)
