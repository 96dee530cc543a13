"""Documents that may share most of their shingles, found by the rarest ones they share.

Let the shingles of a set of n be ordered from rare to common. A set that has at
least the part t of them in common with another one then shares one of its
first n - t * n + 1, and so does the other. Only these are compared, so a
passage that many documents quote brings them together only if they hold little else.

Shingles are counted in pieces of some thousand documents. A piece asks for each
of its shingles once, however many of its documents hold it, and gets back only
those that occur elsewhere too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wattline.llm.groups import single_groups
from wattline.llm.words import LOWER, NOT_SPACE, Chunk, find_words, mix, prefix_hash, shingle_hashes, span_hash, text_chunks

PIECE_BYTES = 8 << 20
PIECE_DOCUMENTS = 60_000
PART_SHINGLES = 2_000_000
# A shingle's holder is its number in the piece; from here on it says how many hold it, as 65535 - log2.
SEVERAL = 65_520


def shingle_sets(chunk: Chunk, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text."""
    data = LOWER[chunk.data]
    words = find_words(data, chunk.offsets, NOT_SPACE)
    tokens, offsets = shingle_hashes(span_hash(prefix_hash(data), words.starts, words.ends), words.offsets, size)
    sets = []
    for first, last in zip(offsets[:-1], offsets[1:], strict=True):
        own = np.sort(tokens[first:last])
        sets.append(own[np.r_[True, own[1:] != own[:-1]][:len(own)]])
    return sets


def _pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[dict[bytes, int]]:
    """The distinct sets of some documents, each with the smallest id that has it."""
    least: dict[bytes, int] = {}
    held = 0
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            ids = batch.column(0).slice(chunk.first, len(chunk)).to_pylist()
            for key, tokens in zip(ids, shingle_sets(chunk, size), strict=True):
                if key is None or not len(tokens):
                    continue
                packed = tokens.tobytes()
                held += 0 if packed in least else len(packed)
                least[packed] = min(key, least.get(packed, key))
                if held >= PIECE_BYTES or len(least) >= PIECE_DOCUMENTS:
                    yield least
                    least, held = {}, 0
    if least:
        yield least


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of equal values."""
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    return first, np.diff(np.r_[first, len(values)])


def _read(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def rarest_shared(texts: DataFrame, shingles: int, size: int, percent: int) -> DataFrame:
    """``id`` and packed ``keys``: two similar texts have a key in common.

    ``texts`` has the columns ``id`` and ``text``, and about ``shingles``
    distinct shingles over all texts. Of equal texts at least the one with the
    smallest id gets keys. Texts without a key are similar to no different one.
    """
    parts = max(12, -(-shingles // PART_SHINGLES))
    packed = "part int, piece long, tokens binary, holders binary, levels binary, ids binary, sizes binary"
    names = [field.split()[0] for field in packed.split(", ")]
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]

    def rows(values: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*values, strict=True), kinds, strict=True)], names=names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, least in enumerate(_pieces(batches, size)):
            ids, sizes = np.fromiter(least.values(), np.int64), np.array([len(s) // 8 for s in least])
            tokens = np.frombuffer(b"".join(least), np.uint64)
            # The name tells if a repeated task should ever cut its texts into other pieces.
            name = hashlib.blake2b(ids.tobytes() + sizes.tobytes() + f"{TaskContext.get().partitionId()} {number}".encode(), digest_size=8)
            piece = int.from_bytes(name.digest(), "big", signed=True)
            code = ((tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)) << np.uint64(32) | tokens & np.uint64(0xFFFFFFFF)
            order = np.argsort(code, kind="stable")
            code, holder = code[order], np.repeat(np.arange(len(ids)), sizes)[order].astype(np.uint16)
            first, times = _runs(code)
            asked, several = code[first], np.repeat(times > 1, times)
            mark = np.where(times > 1, 65535 - np.log2(times).astype(int), holder[first]).astype(np.uint16)
            cuts = np.searchsorted(asked >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
            yield rows([(piece % parts, piece, code[several].tobytes(), holder[several].tobytes(), None, ids.tobytes(), sizes.tobytes()),
                        *[(k, piece, asked[a:b].astype(np.uint32).tobytes(), mark[a:b].tobytes(), None, None, None)
                          for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in single_groups(batches, "part"):
            described = pc.is_valid(table.column("ids"))
            yield from table.filter(described).to_batches()
            table = table.filter(pc.invert(described))
            if not len(table):
                continue
            tokens, mark = _read(table.column("tokens"), np.uint32), _read(table.column("holders"), np.uint16)
            order = np.argsort(tokens, kind="stable")
            first, times = _runs(tokens[order])
            holders = np.ones(len(mark), np.uint16)
            holders[mark >= SEVERAL] <<= 65535 - mark[mark >= SEVERAL]
            levels = np.empty(len(tokens), np.uint8)
            levels[order] = np.repeat(np.log2(np.add.reduceat(holders[order], first, dtype=np.int64), dtype=np.float32).astype(np.uint8), times)
            ends = np.cumsum([len(t) // 4 for t in table.column("tokens").to_pylist()])
            part, found = table.column("part")[0].as_py(), []
            for piece, a, b in zip(table.column("piece").to_pylist(), np.r_[0, ends[:-1]], ends, strict=True):
                shared = levels[a:b] > 0
                if shared.any():
                    found.append((part, piece, *[x[a:b][shared].tobytes() for x in (tokens, mark, levels)], None, None))
            if found:
                yield rows(found)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in single_groups(batches, "piece"):
            described = pc.is_valid(table.column("ids"))
            own, answers = table.filter(described), table.filter(pc.invert(described))
            if len(own) != 1:
                raise RuntimeError("the texts came in another order when a task was repeated; write them to a table first")
            ids, sizes = _read(own.column("ids"), np.int64), _read(own.column("sizes"), np.int64)
            several, holder = _read(own.column("tokens"), np.uint64), _read(own.column("holders"), np.uint16)
            lengths = [len(t) // 4 for t in answers.column("tokens").to_pylist()]
            part = np.repeat(answers.column("part").to_numpy().astype(np.uint64), lengths)
            code = part << np.uint64(32) | _read(answers.column("tokens"), np.uint32)
            mark, level = _read(answers.column("holders"), np.uint16), _read(answers.column("levels"), np.uint8)
            one = mark < SEVERAL
            order = np.argsort(code[~one])
            at = np.searchsorted(code[~one][order], several)
            holder, level = np.r_[mark[one], holder], np.r_[level[one], level[~one][order][at]]
            keys = mix(np.r_[code[one], several] + np.uint64(1))
            order = np.lexsort((keys, level, holder))
            keys, holder, shared = keys[order], holder[order], np.bincount(holder, minlength=len(ids))
            # Shingles that no other text has are the rarest, so they take up the first places.
            places = sizes + (-sizes * percent // 100) + 1 - (sizes - shared)
            rank = np.arange(len(keys)) - np.repeat(np.cumsum(shared) - shared, shared)
            keep = rank < places[holder]
            keys, taken = keys[keep], np.bincount(holder[keep], minlength=len(ids))
            ends = np.cumsum(taken)
            some = np.flatnonzero(taken)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array([keys[ends[k] - taken[k]:ends[k]].tobytes() for k in some], pa.binary())],
                                             names=["id", "keys"])

    counted = texts.mapInArrow(ask, packed).repartition(parts, "part").sortWithinPartitions("part").mapInArrow(count, packed)
    return counted.repartition(parts, "piece").sortWithinPartitions("piece").mapInArrow(choose, "id long, keys binary")
