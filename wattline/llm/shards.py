"""A uniform shuffle of a table into shards of exactly equal row counts.

Rows are spread over many small blocks. How many rows each block sends to each
shard is drawn from the hypergeometric law that a perfect shuffle would follow,
given the exact sizes of blocks and shards. Blocks permute their rows and deal
them out by those counts, and every shard permutes what it got. No task sorts
more than a block or a slice of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def draw_count(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken from ``good + bad`` without return, are good ones."""
    if not drawn or not good or not bad:
        return drawn if good else 0
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, drawn))
    # numpy draws from fewer rows only. The law's own chances are summed here, as far from the mean as doubles can tell them from 0.
    share = good / (good + bad)
    reach = 40 + int(12 * (drawn * share * (1 - share)) ** 0.5)
    n = np.arange(max(0, drawn - bad, int(drawn * share) - reach), min(drawn, good, int(drawn * share) + reach) + 1, dtype=float)
    step = np.log(good - n[:-1]) + np.log(drawn - n[:-1]) - np.log(n[1:]) - np.log(bad - drawn + n[1:])
    chance = np.r_[0, np.cumsum(step)]
    total = np.cumsum(np.exp(chance - chance.max()))
    return int(n[np.searchsorted(total, rng.random() * total[-1], "right")])


def _communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows each block sends to each shard: row sums are the blocks, column sums differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(blocks)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix = []
    for rows in blocks:
        sent = []
        for s in range(shards):
            others = int(room[s + 1:].sum())
            due = rows - sum(sent)
            n = draw_count(rng, int(room[s]), others, due)
            sent.append(n)
        room -= np.array(sent)
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, order: Column, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... without gaps in each shard).

    ``order`` is a hash of what tells rows apart, such as their key: it fixes
    the shuffle, so that a lost executor's work is repeated alike. Rows of an
    equal hash are interchangeable. Shards differ by one row at most, and an
    empty table gives no rows. Columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    # Blocks and their rows both grow with the square root of the table: neither the matrix nor a block gets large.
    blocks = max(1, round(total ** 0.5 / 4))
    dealt = rows.withColumn("__order", order).withColumn("__block", F.pmod(F.hash(F.lit(seed), "__order"), F.lit(blocks)))
    sizes = {r["__block"]: r["count"] for r in dealt.groupBy("__block").count().collect()}
    matrix = _communication_matrix([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    # A block's rows up to the s-th bound go to shards 0 to s.
    bounds = rows.sparkSession.createDataFrame(
        [(b, [int(x) for x in np.cumsum(sent)]) for b, sent in enumerate(matrix)], "__block int, __bounds array<long>")
    place = F.row_number().over(W.partitionBy("__block").orderBy(F.xxhash64(F.lit(seed + 1), "__order"), "__order"))
    sent = (dealt.withColumn("__place", place).join(F.broadcast(bounds), "__block")
            .withColumn("shard", F.size(F.filter("__bounds", lambda bound: bound < F.col("__place"))))
            .withColumn("__slice", F.pmod(F.hash(F.lit(seed + 2), "__order"), F.lit(max(1, blocks // shards)))))
    counts = sent.groupBy("shard", "__slice").count()
    before = F.sum("count").over(W.partitionBy("shard").orderBy("__slice")) - F.col("count")
    starts = counts.select("shard", "__slice", before.alias("__start"))
    within = F.row_number().over(W.partitionBy("shard", "__slice").orderBy(F.xxhash64(F.lit(seed + 3), "__order"), "__order"))
    return (sent.withColumn("__within", within).join(starts, ["shard", "__slice"])
            .withColumn("slot", F.col("__start") + F.col("__within") - 1)
            .select(*rows.columns, "shard", "slot"))
