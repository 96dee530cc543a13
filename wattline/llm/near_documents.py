"""Groups of documents that share most of their word shingles.

Documents are brought together by the rarest shingles that they share. Those
connected in this way form neighbourhoods, and inside each a signature tree
finds the pairs that really reach the similarity, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import connected_components
from wattline.llm.groups import group_edges, whole_groups
from wattline.llm.rare_shingles import rarest_shared, shingle_sets
from wattline.llm.signature_tree import SignatureTree, link_similar
from wattline.llm.words import mix, text_chunks
from wattline.session import stage, with_size_check

# Shingles of a neighbourhood that one task holds at a time, for each of two sides.
PART_SHINGLES = 1_000_000


def _first_holders(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key with its smallest id, and the (id, smallest id) pairs of all other holders, once each."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    least = ids[first][np.cumsum(first) - 1] if len(ids) else ids
    other = least != ids
    pairs = np.unique(np.stack([ids[other], least[other]], 1), axis=0)
    return keys[first], ids[first], pairs[:, 0], pairs[:, 1]


def _neighbour_edges(sets: DataFrame, buckets: int) -> DataFrame:
    """Edges between documents with an equal key.

    Keys travel packed by bucket. A batch sends each key once and settles its
    own repeats, so a key that very many copies share is not gathered whole.
    """
    packed = "bucket int, keys binary, ids binary, a binary, b binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("keys")
            keys = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(p.as_buffer(), np.uint64) for p in parts if p.is_valid]])
            counts = np.array([len(p.as_buffer()) // 8 if p.is_valid else 0 for p in parts], np.int64)
            keys, ids, a, b = _first_holders(keys, np.repeat(batch.column("id").to_numpy(), counts))
            bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            spread = np.linspace(0, len(a), buckets + 1).astype(int)
            rows = [(k, keys[cuts[k]:cuts[k + 1]].tobytes(), ids[cuts[k]:cuts[k + 1]].tobytes(),
                     a[spread[k]:spread[k + 1]].tobytes(), b[spread[k]:spread[k + 1]].tobytes()) for k in range(buckets)]
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                                             names=["bucket", "keys", "ids", "a", "b"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
            _, _, a, b = _first_holders(read("keys", np.uint64), read("ids", np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[a, read("a", np.int64)]), pa.array(np.r_[b, read("b", np.int64)])],
                                             names=["a", "b"])

    return (sets.where("id is not null").select("id", "keys").mapInArrow(deal, packed).repartition(buckets, "bucket")
            .sortWithinPartitions("bucket").mapInArrow(meet, "a long, b long"))


def near_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest key reachable over links. A text of fewer words is one shingle. A
    NULL text, or one without words, has none and is linked with nothing. Rows
    with the same key count as one document with several texts; a NULL key
    stays without a component. ``percent`` is 1 at least.
    """
    if percent < 1:
        raise ValueError("texts that share nothing are not brought together")
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                sets = shingle_sets(chunk, size)
                sums = [(int(s.sum()), int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum())) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.array([len(s) for s in sets], pa.int64()),
                     *[pa.array(np.array(column, np.uint64).view(np.int64)) for column in zip(*sums, strict=True)]],
                    names=["id", "n_shingles", "x", "y"])

    sets = stage(source.mapInArrow(describe, "id long, n_shingles long, x long, y long"), "shingle-sets")
    keys = stage(rarest_shared(source, sets.agg(F.sum("n_shingles")).first()[0] or 0, size, percent), "rare-shingles")
    total = keys.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    neighbourhoods = connected_components(_neighbour_edges(keys, max(12, -(-total // (8 << 20)))))
    same_set = ["n_shingles", "x", "y"]
    copies = stage(sets.where("n_shingles > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("first")), "copies")
    members = (sets.select("id", *same_set).join(copies.withColumnRenamed("first", "id"), ["id", *same_set])
               .join(neighbourhoods.withColumnRenamed("node", "id"), "id").select("id", "component", "n_shingles", "x").distinct())
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("sets")).where("sets > 1")
    members = stage(members.join(totals, "component").select(
        "id", "component", "x", F.ceil(F.col("total") / PART_SHINGLES).cast("int").alias("parts")), "members")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(3)):
                own = shingle_sets(chunk, size)
                keep = [k for k, s in enumerate(own) if len(s)]
                rows = batch.slice(chunk.first, len(chunk)).take(pa.array(keep, pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array([own[k].tobytes() for k in keep], pa.binary())],
                                                 names=["id", "component", "parts", "tokens"])

    wanted = members.select("id", "component", "parts").distinct()
    tokens = (source.join(with_size_check(wanted), "id").select("id", "component", "parts", "text")
              .mapInArrow(cut, "id long, component long, parts int, tokens binary"))
    # A large neighbourhood is cut into parts, and each pair of parts is compared on its own.
    part = F.pmod(F.hash("id"), "parts")
    paired = (tokens.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "tokens", (F.col("part") > F.col("other")).alias("right"), (F.col("part") == F.col("other")).alias("alone"),
                      F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("block")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            edges = group_edges(table.column("block").to_numpy())
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                group = table.slice(first, last - first)
                right = group.column("right").to_numpy(zero_copy_only=False)
                order = np.argsort(right, kind="stable")
                ids = group.column("id").to_numpy()[order]
                own = [np.frombuffer(group.column("tokens")[int(k)].as_buffer(), np.uint64) for k in order]
                split, alone = int((~right).sum()), group.column("alone")[0].as_py()
                if len(own) < 2 or not alone and split in (0, len(own)):
                    continue
                bits = 1 << max(9, int(8 * sum(len(s) for s in own) // len(own)).bit_length())
                left = SignatureTree(own if alone else own[:split], bits)
                labels = np.unique(ids, return_inverse=True)[1]
                link_similar(left, left if alone else SignatureTree(own[split:], bits), labels, percent)
                least = np.full(labels.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(least, labels, ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least[labels])], names=["a", "b"])

    links = paired.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")
    of_copies = sets.select("id", *same_set).join(copies, same_set).select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.unionByName(of_copies))
    return (sets.select("id", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """``docs`` without the near-copies of a document with a smaller key.

    ``size`` and ``percent`` say what a near-copy is, as in ``near_documents``.
    Rows are told apart by key and text: those equal in both are one document
    and leave one row, and other texts under the key of a copy stay. A NULL key
    is smaller than all others.
    """
    named = docs.withColumn("__row", F.xxhash64(key, text))
    groups = stage(near_documents(named.select("__row", text), "__row", text, size, percent).groupBy("__row").agg(
        F.min("component_id").alias("group"), F.count("*").alias("times")), "groups")
    linked = groups.join(with_size_check(groups.where(F.col("group") != F.col("__row")).select("group").distinct()), "group", "left_semi")
    linked = stage(named.select("__row", key).join(with_size_check(linked), "__row").select("group", "__row", F.col(key).alias("key")).distinct(), "linked")
    first = linked.groupBy("group").agg(F.min(F.struct("key", "__row"))["__row"].alias("first"))
    copies = stage(linked.join(first, "group").where(F.col("first") != F.col("__row")).select("__row"), "copies")
    kept = named.join(with_size_check(copies), "__row", "left_anti")
    repeated = groups.where("times > 1").select("__row")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    repeated = with_size_check(repeated)
    once = kept.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return kept.join(repeated, "__row", "left_anti").unionByName(once).select(*docs.columns)
