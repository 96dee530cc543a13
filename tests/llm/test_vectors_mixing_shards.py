"""Vector near-copies, source mixing and shards, on small invented rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from wattline.llm.mixing import earliest_deadline_first, mix_sources
from wattline.llm.near_vectors import near_vectors
from wattline.llm.shards import draw_count, shuffle_into_shards


def test_near_vectors_equal_all_cosines(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 24))
    copies = np.repeat(base[:8], 12, 0) + rng.standard_normal((96, 24)) * 0.05
    matrix = np.concatenate([base, copies, base[:1], base[:1] * 3]).round(3)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in unit:
        group = np.where(near, group, len(unit)).min(1)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(matrix)] + [(1000 + k, v) for k, v in enumerate(odd)]
    found = {r["vec_id"]: tuple(r)[1:] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {k: v[1] for k, v in found.items()} == {**dict(enumerate(group.tolist())), **{1000 + k: 1000 + k for k in range(6)}}
    links = sum(v[0] for v in found.values())
    assert 0.97 * (near.sum() - len(unit)) <= links <= near.sum() - len(unit)


def test_vectors_with_one_id_are_told_apart(spark):
    axis = lambda k, second=0.0: [1.0 if j == k else second for j in range(6)]
    rows = [(1, axis(0)), (1, axis(1)), (2, axis(0, 0.01)), (3, axis(1, 0.01)), (3, axis(1)), (None, axis(2)), (7, axis(2, 0.01)),
            (None, axis(3)), (None, None), (9, axis(4))]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(str, (tuple(r) for r in near_vectors(docs).collect())))
    assert found == sorted(map(str, [(1, 1, 1, True), (1, 2, 1, True), (2, 1, 1, False), (3, 2, 1, False), (3, 2, 1, False), (None, 1, 7, None),
                                     (7, 1, 7, True), (None, 0, None, None), (None, 0, None, None), (9, 0, 9, True)]))
    assert near_vectors(docs.where("false")).count() == 0


def test_at_every_place_of_the_mix_each_source_is_within_a_block_of_its_weight(spark):
    weights = {"a": 5, "b": 1, "c": 1, "d": 0.2, "e": 3.3}
    docs = spark.createDataFrame([(f"{s}{k}", s) for s in weights for k in range(40)], "doc_id string, source string")
    mixed = mix_sources(docs, "source", F.lit(1), F.xxhash64("doc_id"), weights, block_size=1).orderBy("mix_slot").collect()
    done = dict.fromkeys(weights, 0)
    assert [r["mix_slot"] for r in mixed] == list(range(len(mixed)))
    for place, row in enumerate(mixed, 1):
        assert row["mix_block"] == done[row["source"]] and row["mix_round"] == done[row["source"]] // 40
        done[row["source"]] += 1
        assert all(abs(n - place * weights[s] / 10.5) < 1 for s, n in done.items())
    assert min(done.values()) == 40


def test_deadlines_hold_for_thousands_of_sources_and_tiny_weights():
    rng = np.random.default_rng(4)
    weights = [int(w) for w in np.exp(rng.uniform(0, 30, 3000)).astype(np.int64) + 1]
    order = earliest_deadline_first(weights, 20_000)
    done, share = np.zeros(len(weights)), np.array(weights) / sum(weights)
    for place, source in enumerate(order, 1):
        done[source] += 1
        assert np.abs(done - place * share).max() < 1


def test_a_tiny_source_is_used_as_often_as_its_weight_asks(spark):
    docs = spark.createDataFrame([(k, "big" if k else "tiny", 1_000_000 if k else 100) for k in range(3000)],
                                 "doc_id long, source string, size long")
    mixed = mix_sources(docs, "source", F.col("size"), F.xxhash64("doc_id"), block_size=1_000_000)
    # Its weight asks for 100 ** 0.8 * 2.999e9 ** 0.2 bytes, about 31 times its size.
    uses = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert uses == {"big": 2999, "tiny": math.ceil(100 ** 0.8 * 2.999e9 ** 0.2 / 100)}
    # As many sources as there are web domains.
    many = docs.withColumn("source", F.col("doc_id").cast("string"))
    assert mix_sources(many, "source", F.lit(1), F.xxhash64("doc_id")).count() == 3000


def test_mixing_keeps_every_row_and_lifts_small_sources(spark):
    rows = [(k, ["big", "small", None][0 if k % 20 > 1 else 1 + k % 2], 10) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(docs, "source", F.col("size"), F.xxhash64("doc_id"), tempering=0.5)
    uses = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert {r["doc_id"] for r in mixed.where("mix_round = 0").collect()} == set(range(4000))
    assert uses["big"] >= 3600 and uses["small"] > 400 and uses[None] > 400
    assert mix_sources(docs.where("false"), "source", F.col("size"), F.xxhash64("doc_id")).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = [(k % 900 if k % 7 else None, "x") for k in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, shard string")
    found = shuffle_into_shards(docs, 8, F.xxhash64("doc_id", F.monotonically_increasing_id())).collect()
    sizes = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)]
    assert all(slots == list(range(len(slots))) for slots in sizes) and sum(map(len, sizes)) == 1003
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(k) for k, _ in rows)
    assert shuffle_into_shards(docs.where("false"), 8, F.xxhash64("doc_id")).count() == 0


def test_counts_are_drawn_exactly_from_more_rows_than_numpy_takes():
    rng = np.random.default_rng(8)
    drawn = np.array([draw_count(rng, 2 * 10**11, 6 * 10**11, 40_000) for _ in range(4000)])
    # Mean and variance of the hypergeometric law.
    assert abs(drawn.mean() - 10_000) < 6 * (7500 / 4000) ** 0.5 and 0.88 < drawn.var() / 7500 < 1.12
    few = np.bincount([draw_count(rng, 10**9, 3 * 10**9, 2) for _ in range(8000)], minlength=3) / 8000
    assert np.abs(few - [9 / 16, 6 / 16, 1 / 16]).max() < 0.03
    assert draw_count(rng, 2 * 10**9, 0, 7) == 7 and draw_count(rng, 0, 2 * 10**9, 7) == 0
