"""Benchmark passages inside documents.

A benchmark text is a set of windows of consecutive words. To contain a window
a document must hold all of its shingles, so it is enough to look for the
rarest one: that shingle is the window's prefix when shingles are ordered by
how many documents hold them. A document that holds it there is compared with
the window word by word, at the only place where the window can start.

Documents that cannot match are left out early by a bitmap of fixed size; the
joins decide, so a benchmark of any size gives exact results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wattline.llm.words import (LETTERS_AND_DIGITS, LOWER, Words, find_words, prefix_hash, shingle_hashes, span_hash,
                                text_chunks)
from wattline.session import stage

FILTER_BITS = 26
SHINGLE = 3


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    lowered = LOWER[data]
    words = find_words(lowered, offsets, LETTERS_AND_DIGITS)
    return words, span_hash(prefix_hash(lowered), words.starts, words.ends).view(np.int64)


def _lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) * width + 1, width, dtype=np.int32)),
                                    pa.array(values.ravel()))


def _window_rows(items: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """Distinct windows: word fingerprints, shingle tokens by place, and the items that hold them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                words, hashes = _hashed_words(chunk.data, chunk.offsets)
                own, counts = batch.column(0).slice(chunk.first, len(chunk)), words.counts()
                for length in range(1, size + 1):
                    windows = np.where(counts >= size, counts - size + 1, 0) if length == size else (counts == length).astype(int)
                    at = np.arange(windows.sum()) + np.repeat(words.offsets[:-1] - np.cumsum(windows) + windows, windows)
                    if not len(at):
                        continue
                    unit = min(length, SHINGLE)
                    places = at[:, None] + np.arange(length - unit + 1)
                    yield pa.RecordBatch.from_arrays(
                        [own.take(pa.array(np.repeat(np.arange(len(chunk)), windows))),
                         _lists(hashes[at[:, None] + np.arange(length)], length),
                         _lists(_tokens(hashes, unit)[places], length - unit + 1), pa.array(np.full(len(at), unit, np.int32))],
                        names=["item", "words", "tokens", "unit"])

    rows = items.select(F.col(item).cast("string"), F.col(text).cast("string")).mapInArrow(
        cut, "item string, words array<long>, tokens array<long>, unit int")
    return rows.groupBy("words", "tokens", "unit").agg(F.collect_set("item").alias("items"))


def _bitmap(tokens: DataFrame) -> np.ndarray:
    """A packed bitmap of fixed size with every token's bit set."""
    block = 1 << 14
    bit = F.col("token").bitwiseAND((1 << FILTER_BITS) - 1)
    cells = (tokens.select(F.floor(bit / block).alias("block"), (bit % block).cast("short").alias("bit"))
             .groupBy("block").agg(F.collect_set("bit").alias("bits")))
    mask = np.zeros(1 << FILTER_BITS, bool)
    for row in cells.collect():
        mask[row["block"] * block + np.array(row["bits"], np.int64)] = True
    return np.packbits(mask, bitorder="little")


def _holding(tokens: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Places of the tokens whose bit is set."""
    bit = tokens & ((1 << FILTER_BITS) - 1)
    return np.flatnonzero(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)


def _tokens(hashes: np.ndarray, unit: int) -> np.ndarray:
    """Fingerprint of the ``unit`` words from each word on; the last ones of a text reach beyond it and match nothing."""
    if not len(hashes):
        return hashes
    padded = np.r_[hashes, np.zeros(unit, np.int64)].view(np.uint64)
    return shingle_hashes(padded, np.array([0, len(padded)]), unit)[0][:len(hashes)].view(np.int64)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", keep: list[str] | None = None, size: int = 10) -> DataFrame:
    """Find every ``size`` consecutive words that a document shares with a benchmark text.

    Returns the columns ``keep`` of every row of ``docs`` with ``n_words``,
    ``n_hit`` (words inside any shared window) and ``benchmark_items`` (sorted
    ids, as text, of the items met). A benchmark text of fewer than ``size``
    words, but not none, is one window. NULL and empty texts hold nothing;
    repeated rows each get their result; items with a NULL id count as hits
    but are not listed.
    """
    spark = docs.sparkSession
    windows = stage(_window_rows(benchmark, item, item_text, size), "windows")
    shingles = windows.select("words", "items", "unit", F.posexplode("tokens").alias("place", "token"))
    units = [r["unit"] for r in windows.select("unit").distinct().collect()]
    of_all = spark.sparkContext.broadcast(_bitmap(shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0, np.int64)]
            for chunk in text_chunks(batch.column(0)):
                words, hashes = _hashed_words(chunk.data, chunk.offsets)
                for unit in units:
                    tokens = _tokens(hashes, unit)
                    at = _holding(tokens, of_all.value)
                    own = np.searchsorted(words.offsets, at, "right")
                    order = np.lexsort((own, tokens[at]))
                    own, token = own[order], tokens[at][order]
                    parts.append(token[np.r_[True, (np.diff(own) != 0) | (np.diff(token) != 0)][:len(token)]])
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["token", "n"])

    frequency = (docs.select(F.col(text).cast("string")).mapInArrow(count, "token long, n long")
                 .groupBy("token").agg(F.sum("n").alias("n")))
    # A window can only occur if documents hold all its shingles; its rarest one is its prefix.
    rarest = (shingles.join(frequency, "token", "left").groupBy("words", "items", "unit")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "place")).alias("prefix"))
              .where("prefix.n > 0").select("words", "items", "prefix.token", "prefix.place"))
    prefixes = stage(rarest, "prefixes")
    of_prefixes = spark.sparkContext.broadcast(_bitmap(prefixes))
    reach = size - 1

    source = docs.select(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)
                           if c not in ("n_words", "n_hit", "benchmark_items")])
    kept = len(source.columns)
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in source.columns]).alias("kept"),
                        F.monotonically_increasing_id().alias("row"), F.col(text).cast("string").alias("text"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                words, hashes = _hashed_words(chunk.data, chunk.offsets)
                at = np.unique(np.concatenate([np.zeros(0, np.int64), *[_holding(_tokens(hashes, u), of_prefixes.value) for u in units]]))
                own = np.searchsorted(words.offsets, at, "right") - 1
                around = at[:, None] + np.arange(-reach, reach + 1)
                inside = (around >= words.offsets[own][:, None]) & (around < words.offsets[own + 1][:, None])
                context = np.where(inside, hashes[np.clip(around, 0, max(len(hashes) - 1, 0))], 0) if len(at) else around
                tokens = np.stack([_tokens(hashes, u)[at] for u in units], 1) if units else np.zeros((0, 1), np.int64)
                entries = pa.StructArray.from_arrays([_lists(tokens, tokens.shape[1]), pa.array(at - words.offsets[own]),
                                                      _lists(context, 2 * reach + 1)], names=["tokens", "at", "context"])
                where = np.searchsorted(own, np.arange(len(chunk) + 1)).astype(np.int32)
                rows = batch.slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(words.counts()),
                                                  pa.ListArray.from_arrays(pa.array(where), entries)],
                                                 names=["kept", "row", "n_words", "places"])

    kept_type = named.schema["kept"].dataType.simpleString() if kept else "struct<>"
    places = named.mapInArrow(look_up, f"kept {kept_type}, row long, n_words long, "
                                       "places array<struct<tokens:array<long>,at:long,context:array<long>>>")
    tried = (places.select("kept", "row", "n_words", F.explode_outer("places").alias("p"))
             .select("kept", "row", "n_words", "p.at", "p.context", F.explode_outer("p.tokens").alias("token"))
             .join(prefixes, "token", "left"))
    length, start = F.size("words"), F.col("at") - F.col("place")
    fits = (start >= 0) & (start + length <= F.col("n_words"))
    met = fits & (F.slice("context", F.lit(reach + 1) - F.col("place"), length) == F.col("words"))
    hits = tried.select("kept", "row", "n_words", F.when(met, start).alias("first"), F.when(met, start + length).alias("end"),
                        F.when(met, F.col("items")).alias("items"))
    covered = F.max("end").over(W.partitionBy("row").orderBy(F.asc_nulls_last("first"), "end").rowsBetween(W.unboundedPreceding, -1))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("first", F.coalesce(covered, F.lit(0))))
    per_row = hits.withColumn("new", new).groupBy("row").agg(
        F.first("kept").alias("kept"), F.first("n_words").alias("n_words"), F.coalesce(F.sum("new"), F.lit(0)).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("benchmark_items"))
    return per_row.select("kept.*", "n_words", "n_hit", "benchmark_items")
