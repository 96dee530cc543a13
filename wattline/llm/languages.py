"""Language identification with labelled spans for texts that mix languages.

Each word gets a score per language from byte trigrams. The script of its
letters narrows the languages that may claim it, and a Viterbi pass with a
penalty for switching labels the words of a text, so a quotation in another
language becomes a span of its own instead of noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.words import LETTERS_AND_DIGITS, LOWER, Words, add_text_columns, find_words, text_chunks

GRAM_BITS = 17
UNKNOWN = "und"
# Scores (one for each word and language) that are held at a time, and languages counted at a time.
PATH_SCORES = 2_000_000
COUNTED_LANGUAGES = 64
# Longer texts are labelled in stretches side by side, each with so many words of context before and after it.
STRETCH, CONTEXT = 2000, 100

# Unicode ranges of the scripts told apart: first and last code point.
SCRIPTS = {
    "latin": [(0x41, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}


def _script_table() -> np.ndarray:
    """Script number (0 for none) by the first two UTF-8 bytes of a character."""
    table = np.zeros(1 << 16, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            for point in range(first, last + 1, 1 if first < 0x800 else 64):
                lead = chr(point).encode()
                if len(lead) > 1:
                    table[lead[0] << 8 | lead[1]] = number
                elif lead.isalpha():
                    table[lead[0] << 8:(lead[0] + 1) << 8] = number
    return table


SCRIPT_OF = _script_table()


@dataclass
class LanguageModel:
    """Languages, log-probability of each trigram per language, and which scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray


def _word_grams(data: np.ndarray, offsets: np.ndarray):
    """Words of a chunk, the trigram number at each of their bytes, and each word's script."""
    data = LOWER[data]
    words = find_words(data, offsets, LETTERS_AND_DIGITS)
    padded = np.zeros(len(data) + 2, np.uint32)
    padded[1:-1] = np.where(LETTERS_AND_DIGITS[data], data, 0)
    code = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
    pair = padded[1:-1] << 8 | padded[2:]
    script = np.maximum.reduceat(SCRIPT_OF[pair], words.starts) if len(words.starts) else np.zeros(0, np.uint8)
    return words, code, script


def train_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the trigrams of every labelled text and return the language model.

    Rows with a NULL label are skipped. The counts are summed by Spark; what
    reaches the driver is one number per language and trigram, whatever the
    number of texts. Without any labelled text every text is undetermined.
    """
    grams = 1 << GRAM_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for label, total in totals.items():
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at, pa.int32()),
                                                  pa.array(total[at])], names=["label", "gram", "n"])
            totals.clear()

        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), dtype=object)
            for chunk in text_chunks(batch.column(1)):
                words, code, script = _word_grams(chunk.data, chunk.offsets)
                own = labels[chunk.first:chunk.last]
                inside = LETTERS_AND_DIGITS[LOWER[chunk.data]]
                sizes, counts = np.diff(chunk.offsets), words.counts()
                for label in set(own):
                    if label not in totals and len(totals) == COUNTED_LANGUAGES:
                        yield from counted()
                    total = totals.setdefault(label, np.zeros(grams + 256, np.int64))
                    mine = own == label
                    total[:grams] += np.bincount(code[np.repeat(mine, sizes) & inside], minlength=grams)
                    total[grams:] += np.bincount(script[np.repeat(mine, counts)], minlength=256)
        yield from counted()

    labelled = docs.where(F.col(language).isNotNull()).select(F.col(language).cast("string"), F.col(text).cast("string"))
    counts = labelled.mapInArrow(count, "label string, gram int, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["label"].unique())
    table = np.zeros((grams + 256, len(languages)))
    table[found["gram"], np.searchsorted(languages, found["label"].to_numpy(str))] = found["n"] if languages else 0
    share = (table[:grams] + 0.5) / (table[:grams] + 0.5).sum(0)
    scripts = table[grams:]
    uses = scripts >= 0.01 * np.maximum(scripts.sum(0), 1)
    uses[0] = True
    return LanguageModel(languages, np.log(share).astype(np.float32), uses)


def _score_words(model: LanguageModel, words: Words, code: np.ndarray, script: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of the words ``at`` per language, relative to the best one that may claim each."""
    begin = words.starts[at[0]]
    code = code[begin:words.ends[at[-1]]]
    spans = np.stack([words.starts[at], words.ends[at]], 1).ravel() - begin
    scores = np.empty((len(at), len(model.languages)), np.float32)
    for j in range(len(model.languages)):
        total = np.r_[0, np.cumsum(model.weights[:, j][code], dtype=np.float64)][spans]
        scores[:, j] = total[1::2] - total[::2]
    allowed = model.uses_script[script[at]]
    allowed[~allowed.any(1)] = True
    scores[~allowed] = -np.inf
    scores -= scores.max(1, keepdims=True)
    return np.maximum(scores, np.float32(-30))


def _best_path(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Most likely language of each word when each switch costs ``penalty``; all texts advance together."""
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    begin, counts = offsets[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = len(counts) - np.searchsorted(counts[::-1], np.arange(longest), "right")
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    stays, bests = [], []
    for t in range(longest):
        value = value[:active[t]]
        best = value.argmax(1)
        switched = value[np.arange(len(value)), best][:, None] - np.float32(penalty)
        stay = value >= switched
        value = np.where(stay, value, switched) + scores[begin[:active[t]] + t]
        stays.append(stay)
        bests.append(best)
        if t + 1 == longest or active[t + 1] < active[t]:
            ended = slice(active[t + 1] if t + 1 < longest else 0, active[t])
            bests[-1] = (best, value[ended].argmax(1), ended)
    path = np.empty(len(scores), np.int16)
    label = np.zeros(len(counts), np.int64)
    for t in range(longest - 1, -1, -1):
        best = bests[t]
        if isinstance(best, tuple):
            best, last, ended = best
            label[ended] = last
        now = label[:active[t]]
        path[begin[:active[t]] + t] = now
        label[:active[t]] = np.where(stays[t][np.arange(len(now)), now], now, best)
    return path


def _label_words(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, penalty: float) -> tuple[Words, np.ndarray]:
    """Words of some texts and the language of each, with a bounded number of scores at a time."""
    words, code, script = _word_grams(data, offsets)
    pieces = -(-words.counts() // STRETCH)
    text = np.repeat(np.arange(len(pieces)), pieces)
    first = words.offsets[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    last = np.minimum(first + STRETCH, words.offsets[text + 1])
    begin, end = np.maximum(first - CONTEXT, words.offsets[text]), np.minimum(last + CONTEXT, words.offsets[text + 1])
    part = np.cumsum(end - begin) * len(model.languages) // PATH_SCORES
    path = np.empty(len(words.starts), np.int16)
    for own in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
        if len(own):
            sizes = end[own] - begin[own]
            where = np.r_[0, np.cumsum(sizes)]
            at = np.arange(where[-1]) + np.repeat(begin[own] - where[:-1], sizes)
            found = _best_path(_score_words(model, words, code, script, at), where, penalty)
            inner = (at >= np.repeat(first[own], sizes)) & (at < np.repeat(last[own], sizes))
            path[at[inner]] = found[inner]
    return words, path


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None,
                    penalty: float = 12.0) -> DataFrame:
    """Add each text's main language, its share of the text's letters, and its language spans.

    ``lang_pred`` is the language with most bytes of words, ``und`` for a NULL
    text or one without a letter; ``lang_score`` is its share (0 for ``und``).
    ``spans`` lists runs of words in one language with first and last word,
    counted from 0. Equal shares go to the first language in order, and repeated
    rows each get their result. Texts of over 2000 words are labelled in
    stretches that see 100 words of context on either side.
    """
    span = T.StructType([T.StructField("lang", T.StringType()), T.StructField("first_word", T.IntegerType()),
                         T.StructField("last_word", T.IntegerType())])
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
              T.StructField("spans", T.ArrayType(span))]
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def label(model: LanguageModel, words: Words, path: np.ndarray) -> tuple[np.ndarray, ...]:
        """Best language and share for some texts, and their spans: text, language, first and last word."""
        k, length, per_text = len(model.languages), words.ends - words.starts, words.counts()
        offsets, texts = np.r_[0, np.cumsum(per_text)], len(per_text)
        owner = np.repeat(np.arange(texts), per_text)
        weight = np.bincount(owner * k + path, weights=length, minlength=texts * k).reshape(-1, k)
        best, total = weight.argmax(1), weight.sum(1)
        change = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(path) != 0)][:len(path)])
        last = np.r_[change[1:], len(path)][:len(change)] - 1
        begin = offsets[owner[change]]
        return (best, weight[np.arange(texts), best] / np.maximum(total, 1), np.diff(np.searchsorted(change, offsets)),
                path[change], change - begin, last - begin)

    def compute(column: pa.Array) -> list[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        if not model.languages or not len(column):
            nothing = np.zeros(len(column), np.int64)
            done = [(nothing, nothing / 1.0, nothing, *[np.zeros(0, np.int64)] * 3)]
        else:
            done = [label(model, *_label_words(model, chunk.data, chunk.offsets, penalty)) for chunk in text_chunks(column)]
        best, share, spans, language, first, last = (np.concatenate(x) for x in zip(*done, strict=True))
        entries = pa.StructArray.from_arrays([pa.array(names[language], pa.string()), pa.array(first, pa.int32()),
                                              pa.array(last, pa.int32())], fields=list(SPAN))
        where = np.r_[0, np.cumsum(spans)].astype(np.int32)
        return [pa.array(names[best], pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(where), entries)]

    labelled = add_text_columns(docs.withColumn("__letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))),
                                text, fields, compute, [*(docs.columns if keep is None else keep), "__letter"])
    known = F.col("__letter")
    return (labelled.withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("lang_score", F.when(known, F.col("lang_score")).otherwise(0.0)).drop("__letter"))


SPAN = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32())])
