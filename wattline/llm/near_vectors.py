"""Near-copies among embedding vectors by Euclidean hashing and exact cosines.

Normalised vectors are projected on random directions and the projections cut
into steps. Vectors that agree in all steps of a table share a bucket. Several
tables make it likely that two close vectors meet in one of them, and pairs that
meet are compared by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import connected_components
from wattline.llm.groups import group_edges, whole_groups
from wattline.session import stage

STEP = 2.0
BLOCK = 512


def _meeting_chance(distance: float) -> float:
    """Chance that one quantised projection agrees for two vectors at a distance."""
    t = STEP / distance
    tail = 0.5 * math.erfc(t / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def hash_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Projections per table and tables for a number of vectors.

    Unrelated vectors, at right angles, meet about once per vector and table;
    a pair right at the threshold meets in some table with chance ``recall``,
    closer pairs more surely.
    """
    width = max(1, math.ceil(math.log(max(vectors, 2)) / -math.log(_meeting_chance(math.sqrt(2)))))
    together = _meeting_chance(math.sqrt(max(2 - 2 * threshold, 1e-9))) ** width
    return width, max(1, math.ceil(math.log(1 - recall) / math.log1p(-together)))


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and unit vectors of a list column, for each length of vector in it."""
    lengths = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1])
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows][:, None] + np.arange(length)]
        # Large and tiny components are scaled first, so that their squares stay finite.
        matrix /= np.abs(matrix).max(1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _signatures(column: pa.Array, width: int, tables: int, seed: int) -> np.ndarray:
    out = np.zeros((len(column), tables), np.int64)
    for rows, unit in _matrices(column):
        rng = np.random.default_rng([seed, unit.shape[1]])
        directions, shifts = rng.standard_normal((unit.shape[1], width * tables)), rng.random(width * tables) * STEP
        steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64).reshape(-1, tables, width)
        mixer = rng.integers(1, 1 << 62, width) | 1
        out[rows] = (steps * mixer).sum(2) * 0x9E3779B97F4A7C1 + unit.shape[1]
    return out


def _compare(group: dict[str, np.ndarray], unit: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links counted here for each vector of a bucket block, and the smallest id linked to it inside the block."""
    left, right = group["part"] == group["low"], group["part"] == group["high"]
    near = unit @ unit.T >= threshold
    near &= (left[:, None] & right) | (right[:, None] & left)
    np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    table, signature = int(group["table"][0]), group["signature"]
    # A pair that also meets in an earlier table is counted there.
    fresh = ~(signature[a, :table] == signature[b, :table]).any(1)
    links = np.bincount(a[fresh], group["copies"][b[fresh]], len(unit)).astype(np.int64)
    label, before = group["id"].copy(), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
    return links, label


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                 recall: float = 0.99, seed: int = 11) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``n_links`` counts other rows whose cosine is at least ``threshold``;
    ``component_id`` is the smallest key reachable over links. A vector that is
    NULL, empty, all zeros, or holds a NULL or a component that is not finite
    has no link. Vectors of different lengths are never linked. Equal vectors
    are compared once, however often they occur. Rows with the same key are
    vectors of their own. A NULL key never counts as the smallest; a component
    of NULL keys alone has a NULL ``component_id``.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    print_of = F.when(usable, F.struct(F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(seed), "vector").alias("y")))
    rows = rows.withColumn("print", print_of)
    distinct = stage(rows.where("print is not null").groupBy("print").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("id", F.monotonically_increasing_id()), "vectors")
    width, tables = hash_plan(distinct.count(), threshold, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = _signatures(batch.column(1), width, tables, seed)
            offsets = pa.array(np.arange(0, signature.size + 1, tables, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(signature.ravel()))],
                                             names=["id", "signature"])

    signed = stage(distinct.select("id", "vector").mapInArrow(sign, "id long, signature array<long>"), "signatures")
    keys = signed.select("id", F.posexplode("signature").alias("table", "bucket"))
    shared = keys.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    # A large bucket is cut into parts, and each pair of parts is a task's worth of comparisons.
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = keys.join(shared, ["table", "bucket"]).withColumn("part", F.pmod(F.hash("id"), parts))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = (paired.select("id", "table", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                            F.xxhash64("table", "bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
              .join(distinct.select("id", "copies", "vector"), "id").join(signed, "id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            columns = {n: table.column(n).to_numpy() for n in ("block", "table", "part", "low", "high", "id", "copies")}
            columns["signature"] = table.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, tables)
            matrices = list(_matrices(table.column("vector").combine_chunks()))
            unit = np.zeros((len(table), max(m.shape[1] for _, m in matrices)))
            for at, matrix in matrices:
                unit[at, :matrix.shape[1]] = matrix
            links, labels = np.zeros(len(table), np.int64), columns["id"].copy()
            edges = group_edges(columns["block"])
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                own = slice(first, last)
                links[own], labels[own] = _compare({n: v[own] for n, v in columns.items()}, unit[own], threshold)
            some = (links > 0) | (labels != columns["id"])
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (columns["id"], links, labels)], names=["id", "links", "label"])

    compared = stage(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "id long, links long, label long"), "links")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("label").alias("b")))
    named = (distinct.select("print", "copies", "least", F.col("id").alias("node")).join(links.withColumnRenamed("id", "node"), "node", "left")
             .join(components, "node", "left"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("least").alias("smallest"))
    named = named.join(smallest, "component", "left")
    return (rows.select("id", "print").join(named, "print", "left")
            .select(F.col("id").alias(key), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    F.coalesce("smallest", "least", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
