"""Passages that repeat across documents, found by sorting text positions only as deep as a passage is long.

Two texts share a passage of ``length`` bytes exactly when two of their suffixes
agree in the first ``length`` bytes. The suffixes are sorted most significant
digit first, and those alone in their group drop out after each digit:

1. Every window of ``length`` bytes names one short string inside it, its anchor
   (the one with the smallest hash). Equal windows have equal anchors, so the
   anchor is a first digit. Windows whose anchor no other document has drop out.
2. The others travel to the bucket of their anchor, where the halves of the
   window are the next two digits. What is still together then is equal. A
   bucket is sorted a few anchors at a time, and an anchor with very many
   windows by one share of the next digit after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.groups import group_edges, whole_groups
from wattline.llm.words import Chunk, powers, prefix_hash, span_hash, text_chunks

ANCHOR = 20
# Size of the map of shared anchors. A fuller map lets more windows through; it never loses one.
MAP_BITS = 28
BUCKET_BYTES = 8 << 20
# Text of a bucket that is hashed at a time, and that is sorted at a time.
SLICE_BYTES = 1 << 20
SORT_BYTES = 8 << 20


def _windows(chunk: Chunk, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one anchor: first, last, text, anchor fingerprint, and the chunk's running hash."""
    total, n = prefix_hash(chunk.data), len(chunk.data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), total
    grams = len(chunk.data) - ANCHOR + 1
    key = (total[ANCHOR:] - total[:-ANCHOR]) * powers(len(total))[1][:grams]
    key ^= key >> np.uint64(32)
    key *= np.uint64(0xD6E8FEB86659FD93)
    # Hash first and place second: the smallest is the leftmost of equal ones.
    key = key & np.uint64(0xFFFFFFFF00000000) | np.arange(grams, dtype=np.uint64)
    span, have = length - ANCHOR + 1, 1
    while have * 2 <= span:
        key = np.minimum(key[:-have], key[have:])
        have *= 2
    key = np.minimum(key[:n], key[span - have:span - have + n])
    anchor = (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.ones(n + 1, bool)
    # Windows that would leave their text.
    late = np.maximum(chunk.offsets[1:] - length + 1, chunk.offsets[:-1])
    step = np.zeros(len(chunk.data) + 1, np.int32)
    np.add.at(step, late, 1)
    np.add.at(step, chunk.offsets[1:], -1)
    valid[:n] = np.cumsum(step)[:n] == 0
    valid[n] = False
    change = np.r_[True, anchor[1:] != anchor[:-1]]
    change[chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < n)]] = True
    first = np.flatnonzero(valid[:n] & (change | ~np.r_[False, valid[:n - 1]]))
    last = np.flatnonzero(valid[:n] & (np.r_[change[1:], True] | ~valid[1:]))
    at = anchor[first]
    return first, last, np.searchsorted(chunk.offsets, first, "right") - 1, span_hash(total, at, at + ANCHOR), total


def _packed(bucket: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with its part of each column as bytes; rows must be sorted by bucket."""
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    some = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), *[pa.array([c[cuts[k]:cuts[k + 1]].tobytes() for k in some], pa.binary()) for c in columns.values()]],
        names=["bucket", *columns])


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _shared_anchors(texts: DataFrame, length: int, bucket_bits: int) -> np.ndarray:
    """A packed map with the bit of every anchor that at least two texts have."""
    buckets, slice_bits = 1 << bucket_bits, MAP_BITS - bucket_bits

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for chunk in text_chunks(batch.column(0)):
                _, _, own, anchors, _ = _windows(chunk, length)
                found.append(anchors)
                owners.append(own + chunk.first)
            anchors, own = np.concatenate(found), np.concatenate(owners)
            order = np.argsort(anchors)
            anchors, own = anchors[order], own[order]
            edge = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]][:len(anchors)])
            if not len(edge):
                continue
            # Batches share no text, so an anchor sent twice is shared; one shared inside a batch says so itself.
            several = np.minimum.reduceat(own, edge) != np.maximum.reduceat(own, edge)
            anchors = anchors[edge]
            code = (anchors << np.uint64(bucket_bits) >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE) | several
            yield _packed(anchors >> np.uint64(64 - bucket_bits), buckets, {"codes": code.astype(np.uint32)})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            ids = table.column("bucket").to_numpy()
            for bucket in np.unique(ids):
                codes = np.sort(_column(table.filter(pa.array(ids == bucket)), "codes", np.uint32))
                plain = codes >> np.uint32(1)
                shared = (codes & np.uint32(1)).astype(bool)
                shared[1:] |= plain[1:] == plain[:-1]
                bits = np.zeros(1 << slice_bits, bool)
                bits[plain[shared] >> np.uint32(31 - slice_bits)] = True
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()],
                                                                                          pa.binary())], names=["bucket", "bits"])

    dealt = texts.mapInArrow(deal, "bucket int, codes binary").repartition(buckets, "bucket").sortWithinPartitions("bucket")
    whole = np.zeros((buckets, (1 << slice_bits) // 8), np.uint8)
    for row in dealt.mapInArrow(meet, "bucket int, bits binary").toLocalIterator():
        whole[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def _merge(doc: np.ndarray, mark: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Spans of each text, those that overlap or touch joined."""
    order = np.lexsort((first, mark, doc))
    doc, mark, first, end = doc[order], mark[order], first[order], end[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])][:len(doc)]
    # Ends never fall within a text if counted on from all texts before it.
    base = (np.cumsum(new) - 1) << 40
    reach = np.maximum.accumulate(end + base)
    new[1:] |= (first + base)[1:] > reach[:-1]
    at = np.flatnonzero(new)
    last = np.r_[at[1:], len(doc)][:len(at)] - 1
    return pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(mark[at]), pa.array(first[at]), pa.array((reach - base)[last])],
                                      names=["doc", "mark", "first", "end"])


@dataclass
class Runs:
    """Runs of windows: their document, the mark of its text, where they start in it, and their bytes, one after another."""

    doc: np.ndarray
    mark: np.ndarray
    first: np.ndarray
    width: np.ndarray
    body: np.ndarray

    def __post_init__(self):
        self.starts = np.cumsum(self.width) - self.width

    def texts(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows in blocks of about ``SLICE_BYTES``, with a running hash of their bytes and where each starts in it."""
        block = (np.cumsum(self.width[rows]) - self.width[rows]) // SLICE_BYTES
        for own in np.split(rows, np.flatnonzero(block[1:] != block[:-1]) + 1):
            width = self.width[own]
            starts = np.cumsum(width) - width
            yield own, prefix_hash(self.body[np.repeat(self.starts[own] - starts, width) + np.arange(width.sum())]), starts

    def repeats(self, rows: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
        """Spans of ``rows``, all that have certain anchors, that a smaller document has too."""
        # Equal runs, now from all batches: only the smallest document's windows are looked at.
        prints = np.concatenate([span_hash(total, at, at + self.width[own]) for own, total, at in self.texts(rows)])
        repeated = _later(self.doc[rows], prints)
        whole, rest = rows[repeated], rows[~repeated]
        if len(whole):
            yield _merge(self.doc[whole], self.mark[whole], self.first[whole], self.first[whole] + self.width[whole])
        shares, half = -(-int(self.width[rest].sum()) // SORT_BYTES), length // 2
        for share in range(shares):
            found = []
            for own, total, at in self.texts(rest):
                windows = self.width[own] - length + 1
                run = np.repeat(np.arange(len(own)), windows)
                shift = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
                digit = span_hash(total, at[run] + shift, at[run] + shift + half)
                mine = np.flatnonzero(digit % np.uint64(shares) == share)
                start = at[run[mine]] + shift[mine]
                found.append((digit[mine], span_hash(total, start + half, start + length), own[run[mine]], shift[mine]))
            digit, last, run, shift = (np.concatenate(x) for x in zip(*found, strict=True))
            again = _later(self.doc[run], digit, last)
            run, first = run[again], self.first[run[again]] + shift[again]
            if len(run):
                yield _merge(self.doc[run], self.mark[run], first, first + length)


def _later(doc: np.ndarray, *digits: np.ndarray) -> np.ndarray:
    """Which rows have the digits (most significant first) of a row of a smaller document; rows alone drop out after each digit."""
    left, group = np.arange(len(doc)), np.zeros(len(doc), np.int64)
    for digit in digits:
        order = np.lexsort((digit[left], group))
        left, group = left[order], group[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (digit[left[1:]] != digit[left[:-1]])][:len(left)]
        group = np.cumsum(new) - 1
        several = np.bincount(group, minlength=1)[group] > 1
        left, group = left[several], group[several]
    later = np.zeros(len(doc), bool)
    if len(left):
        edge = group_edges(group)
        later[left] = doc[left] > np.repeat(np.minimum.reduceat(doc[left], edge[:-1]), np.diff(edge))
    return later


def _anchor_slices(piece: np.ndarray, width: np.ndarray) -> list[np.ndarray]:
    """Rows with equal ``piece`` stay together, in slices of about ``SLICE_BYTES``."""
    order = np.argsort(piece, kind="stable")
    before = np.cumsum(width[order]) - width[order]
    edges = group_edges(piece[order])[:-1]
    block = before[edges] // SLICE_BYTES
    return np.split(order, edges[1:][block[1:] != block[:-1]])


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Byte spans covered by strings of ``length`` bytes that also start in a document with a smaller key.

    One row per span: ``doc``, ``mark`` (hash of the text), ``first`` and ``end``
    (from 0, end excluded). Spans of one text may overlap or touch.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"passages of fewer than {2 * ANCHOR} bytes are not supported")
    source = docs.where(F.col(key).isNotNull() & (F.octet_length(text) >= length)).select(
        F.col(text).cast("string").alias("text"), F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("mark"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(4, min(16, int(size // BUCKET_BYTES // 4).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(_shared_anchors(source.select("text"), length, bucket_bits))
    buckets = max(12, -(-size // BUCKET_BYTES))
    names = ("doc", "mark", "first", "width", "piece", "body")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = shared.value
        for batch in batches:
            docs, marks = batch.column("doc").to_numpy(), batch.column("mark").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                first, last, own, anchors, total = _windows(chunk, length)
                bit = anchors >> np.uint64(64 - MAP_BITS)
                kept = np.flatnonzero(seen[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                first, end, own, anchors = first[kept], last[kept] + length, own[kept], anchors[kept]
                doc, prints = docs[own + chunk.first], span_hash(total, first, end)
                # Of equal runs of windows here, only the smallest document's go on; the others are repeats already.
                order = np.lexsort((doc, prints))
                new = np.r_[True, prints[order][1:] != prints[order][:-1]][:len(order)]
                least = doc[order][new][np.cumsum(new) - 1] if len(order) else doc
                settled = order[doc[order] != least]
                if len(settled):
                    spans = _merge(doc[settled], marks[own[settled] + chunk.first], first[settled] - chunk.offsets[own[settled]],
                                   end[settled] - chunk.offsets[own[settled]])
                    columns = {n: spans.column(n).to_numpy() for n in ("doc", "mark", "first", "end")}
                    yield _packed(np.full(len(spans), columns["doc"][0] % buckets), buckets,
                                  {"doc": columns["doc"], "mark": columns["mark"], "first": columns["first"],
                                   "width": np.zeros(0, np.uint32), "piece": np.zeros(0, np.uint16),
                                   "body": columns["end"]})
                go = order[doc[order] == least]
                bucket = (anchors[go] & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)
                by = np.argsort(bucket, kind="stable")
                go, bucket = go[by], bucket[by]
                width = end[go] - first[go]
                from_ = np.repeat(first[go] - np.cumsum(width) + width, width) + np.arange(width.sum())
                rows = _packed(bucket, buckets, {"doc": doc[go], "mark": marks[own[go] + chunk.first],
                                                 "first": first[go] - chunk.offsets[own[go]], "width": width.astype(np.uint32),
                                                 "piece": (anchors[go] >> np.uint64(32)).astype(np.uint16)})
                body, sizes = chunk.data[from_], np.bincount(bucket.astype(np.int64), width, buckets).astype(np.int64)
                ends = np.cumsum(sizes)
                parts = [body[ends[k] - sizes[k]:ends[k]].tobytes() for k in rows.column("bucket").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(parts, pa.binary())], names=["bucket", *names])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            ids = table.column("bucket").to_numpy()
            settled = np.array([len(w.as_buffer()) == 0 for chunk in table.column("width").chunks for w in chunk])
            if settled.any():
                done = table.filter(pa.array(settled))
                yield pa.RecordBatch.from_arrays([pa.array(_column(done, n, np.int64)) for n in ("doc", "mark", "first", "body")],
                                                 names=["doc", "mark", "first", "end"])
            for bucket in np.unique(ids[~settled]):
                own = table.filter(pa.array((ids == bucket) & ~settled))
                runs = Runs(*(_column(own, n, np.int64) for n in ("doc", "mark", "first")), _column(own, "width", np.uint32).astype(np.int64),
                            _column(own, "body", np.uint8))
                for rows in _anchor_slices(_column(own, "piece", np.uint16), runs.width):
                    yield from runs.repeats(rows, length)

    return (source.mapInArrow(deal, "bucket int, doc binary, mark binary, first binary, width binary, piece binary, body binary")
            .repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(sort, "doc long, mark long, first long, end long"))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                             length: int = 50) -> DataFrame:
    """Remove from every text each byte that ``repeated_spans`` covers.

    Adds ``removed_spans`` (joined spans of bytes, end excluded) and
    ``kept_bytes``, the rest of the text in UTF-8; it is binary, since a cut may
    fall inside a character. NULL counts as empty. Texts shorter than ``length``
    and rows with a NULL key stay whole, and so does the first of equal texts;
    rows with the same key do not count as repeats of each other.
    """
    spans = repeated_spans(docs, key, text, length).groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("removed_spans", "kept_bytes")]
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept"), F.col(key).cast("long").alias("doc"),
                        F.xxhash64(text).alias("mark"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    joined = named.join(spans, ["doc", "mark"], "left").select("kept", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rests, removed = [], []
            for body, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans"), strict=True):
                body, place, parts, own = body.as_buffer(), 0, [], []
                for first, end in sorted((s["first"], s["end"]) for s in spans.as_py() or ()):
                    if own and first <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], end)
                    else:
                        own.append({"first": first, "end": end})
                for span in own:
                    parts.append(body[place:span["first"]])
                    place = span["end"]
                rests.append(b"".join([*parts, body[place:]]))
                removed.append(own)
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(removed, SPANS), pa.array(rests, pa.binary())],
                                             names=["kept", "removed_spans", "kept_bytes"])

    kind = joined.schema["kept"].dataType.simpleString()
    return joined.mapInArrow(cut, f"kept {kind}, removed_spans array<struct<first:long,end:long>>, kept_bytes binary").select(
        "kept.*", "removed_spans", "kept_bytes")


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
