"""Interleaving of sources so that every stretch of the mix follows the target weights.

The mix is a row of slots, each filled with one block of a source's text. A
source of weight w may place its k-th block from slot k / w on and has to place
it before slot (k + 1) / w. Taking the released block with the earliest deadline
for every slot meets all deadlines, so after any number of slots each source is
less than one block away from its target. Sources start over until every one
has been used up once, so no row is left out.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wattline.session import stage, with_size_check

# Blocks grow with the data, so that the order of slots always fits in memory.
MAX_SLOTS = 1 << 19


def earliest_deadline_first(weights: list[int], slots: int) -> np.ndarray:
    """The source of every slot, by release times and deadlines from the exact weights."""
    whole = sum(weights)
    waiting = [(0, s, 0) for s in range(len(weights))]
    released, order = [], np.empty(slots, np.int64)
    heapq.heapify(waiting)
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, s, k = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(k + 1) * whole // weights[s]), s, k))
        _, s, k = heapq.heappop(released)
        order[slot] = s
        heapq.heappush(waiting, ((k + 1) * whole // weights[s], s, k + 1))
    return order


def _schedule(regular: list, block: int) -> tuple[pa.Table, pa.Table, int]:
    """Slot of every block, blocks of every source, and the number of slots, for rows of (id, size, weight)."""
    whole = sum(r[2] for r in regular)
    weights = [max(1, round(r[2] / whole * (1 << 52))) for r in regular]
    # Long enough for each source to be used up once.
    slots = max((-(-(-(-r[1] // block)) * sum(weights) // w) for r, w in zip(regular, weights, strict=True)), default=0)
    order = earliest_deadline_first(weights, slots)
    ids, blocks = np.array([r[0] for r in regular], np.int64), np.bincount(order, minlength=len(regular))
    by_source = np.argsort(order, kind="stable")
    number = np.arange(slots) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return (pa.table({"__id": ids[order[by_source]], "mix_block": number, "__slot": by_source}),
            pa.table({"__id": ids, "__granted": blocks * block}), slots)


def mix_sources(rows: DataFrame, source: str, size: Column, order: Column, weights: Mapping[str | None, float] | None = None,
                tempering: float = 0.8, block_size: int | None = None) -> DataFrame:
    """Place blocks of every source in one sequence by target weights.

    Adds ``mix_block`` (the source's block), ``mix_round`` (0 for a row's first
    use) and ``mix_slot`` (the block's place in the mix; rows sorted by it are
    the mix). Without ``weights``, a source's target is its text size to the
    power ``tempering``, which lifts small sources. Rows of a NULL source form a
    source of their own; a source without a positive weight is an error.

    A block holds ``block_size`` of text, give or take one row: by default a
    64th of the largest source, at most 1 MB. Blocks are larger where the mix
    would have over half a million. A source that is due less than one block in
    the whole mix has no slots; all its rows come along in one slot, used as
    often as its weight asks and once at least. ``order`` is a hash that fixes
    the order inside a source.
    """
    names = ("mix_block", "mix_round", "mix_slot")
    rows, spark = rows.drop(*names), rows.sparkSession
    sized = rows.withColumn("__size", size.cast("long")).withColumn("__order", order)
    # A source is numbered in many slices side by side, more of them in a larger table.
    sized = sized.withColumn("__slice", F.pmod(F.hash("__order"), F.lit(max(512, rows.count() >> 16))))
    parts = stage(sized.groupBy(F.col(source).alias("__source"), "__slice").agg(F.sum("__size").alias("__bytes")), "slices")
    sources = parts.groupBy("__source").agg(F.greatest(F.sum("__bytes"), F.lit(1)).alias("__total"))
    if weights is None:
        sources = sources.withColumn("__weight", F.pow("__total", F.lit(tempering)))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "__name string, __weight double")
        sources = sources.join(given, F.col("__source").cast("string").eqNullSafe(F.col("__name")), "left").drop("__name")
        if missing := sources.where("__weight is null or __weight <= 0").first():
            raise ValueError(f"source {missing['__source']!r} has no positive weight")
    largest = sources.agg(F.max("__total")).first()[0]
    if largest is None:
        return rows.select("*", *[F.lit(0).cast("long").alias(n) for n in names])
    block = block_size or max(1, min(1 << 20, largest // 64))
    # Text in the mix for each unit of weight, so that every source of a block or more is used up once.
    scale = sources.where(F.col("__total") >= min(block, largest)).agg(F.max(F.col("__total") / F.col("__weight"))).first()[0]
    sources = stage(sources.select("__source", "__total", "__weight", F.xxhash64("__source").alias("__id"),
                                   (F.col("__weight") * scale).alias("__due")), "sources")
    block = max(block, int(sources.agg(F.sum("__due")).first()[0]) // MAX_SLOTS)
    regular = F.col("__due") >= block * (1 - 1e-9)
    # Each of these sources fills a slot or more, so there are at most as many as slots.
    places, granted, slots = _schedule(sources.where(regular).select("__id", "__total", "__weight").orderBy("__id").collect(), block)
    spread = F.pmod(F.xxhash64("__id"), F.lit(slots or MAX_SLOTS))
    plan = sources.join(with_size_check(spark.createDataFrame(granted)), "__id", "left").select(
        F.col("__source").alias("__name"), "__id", "__total", F.when(F.col("__granted").isNull(), spread).alias("__along"),
        F.coalesce("__granted", F.greatest("__total", F.round("__due").cast("long"))).alias("__granted"))
    starts = parts.withColumn("__start", F.sum("__bytes").over(W.partitionBy("__source").orderBy("__slice")) - F.col("__bytes"))
    plan = starts.join(with_size_check(plan), F.col("__source").eqNullSafe(F.col("__name"))).withColumnRenamed("__slice", "__own_slice")
    before = F.sum("__size").over(W.partitionBy(source, "__slice").orderBy("__order").rowsBetween(W.unboundedPreceding, W.currentRow))
    placed = sized.withColumn("__before", before - F.col("__size")).join(
        with_size_check(plan.drop("__name", "__bytes")), F.col(source).eqNullSafe(F.col("__source")) & (F.col("__slice") == F.col("__own_slice")))
    # A source's text is repeated without end, and its blocks are cut from that.
    at = F.least(F.col("__start") + F.col("__before"), F.col("__total") - 1)
    uses = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__granted") - 1 - at) / F.col("__total"))))
    used = placed.withColumn("__at", at).withColumn("mix_round", uses).withColumn("mix_block", F.when(
        F.col("__along").isNull(), F.floor((F.col("__at") + F.col("mix_round") * F.col("__total")) / block)).otherwise(F.lit(0).cast("long")))
    return (used.join(with_size_check(spark.createDataFrame(places)), ["__id", "mix_block"], "left")
            .withColumn("mix_slot", F.coalesce("__along", "__slot")).select(*rows.columns, *names))
