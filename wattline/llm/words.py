"""Words, shingles and fingerprints of whole texts, a batch of rows at a time.

Texts stay in the UTF-8 buffer that Arrow hands over. Words are found with
byte masks and named by 64-bit fingerprints, so no Python object is made per
word. A batch is cut into chunks of about a MB between texts to bound memory;
a longer text is a chunk of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes that belong to words, after lower-casing A-Z. All bytes of characters
# outside ASCII do.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[ord("0"):ord("9") + 1] = True
LETTERS_AND_DIGITS[ord("a"):ord("z") + 1] = True
LETTERS_AND_DIGITS[128:] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, in place."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 2)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            x = np.full(size, base, np.uint64)
            x[0] = 1
            _powers[k] = np.multiply.accumulate(x)
    return _powers[0][:n], _powers[1][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(len(data) + 1)[0][1:], out=total[1:])
    return total


def span_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of byte spans, the same for equal bytes anywhere."""
    return mix((total[ends] - total[starts]) * powers(len(total))[1][starts] + (ends - starts).astype(np.uint64))


@dataclass
class Chunk:
    """Consecutive rows of a batch: first row, end row, their bytes and offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


@dataclass
class Words:
    """Words of a chunk: byte spans, and for each text its range of words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow column in chunks of about ``limit`` bytes; a NULL is an empty text."""
    if len(column) == 0:
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, body = column.buffers()
    offsets = np.frombuffer(where, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> Words:
    """Maximal runs of ``member`` bytes; runs end where a text ends."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    body, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    cuts = offsets[1:-1]
    before[cuts[cuts < len(data)]] = False
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(body & ~before)
    return Words(starts, np.flatnonzero(body & ~after) + 1, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words inside each text, and their ranges.

    A text of fewer words, but not none, gives one shingle of all its words.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.r_[0, np.cumsum(sizes)]
    # Word index at which each shingle starts.
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], sizes)
    length = np.repeat(np.minimum(counts, size), sizes)
    total = np.full(len(at), size, np.uint64)
    for k in range(size):
        use = length > k
        word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else np.zeros(0, np.uint64)
        total = np.where(use, (total ^ word) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(k + 1), total)
        total ^= total >> np.uint64(29)
    return mix(total), out


def add_text_columns(docs: DataFrame, text: str, fields: Sequence[T.StructField],
                     compute: Callable[[pa.Array], Sequence[pa.Array]], keep: Sequence[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all by default) and new ones that ``compute`` gives for a batch of texts.

    A kept column with the name of a new one gives way to it. Only the kept
    columns and the text leave the scan.
    """
    names = [f.name for f in fields]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    columns = [docs[f"`{c}`"] for c in kept]
    shared = text in kept and docs.schema[text].dataType == T.StringType()
    source = docs.select(*columns) if shared else docs.select(*columns, docs[f"`{text}`"].cast("string").alias("__text"))
    place = kept.index(text) if shared else len(kept)
    schema = T.StructType([*source.schema.fields[:len(kept)], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *compute(batch.column(place))], names=[*kept, *names])

    return source.mapInArrow(run, schema)
