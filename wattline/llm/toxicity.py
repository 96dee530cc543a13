"""Toxicity scores from subword vectors averaged into a linear classifier.

Every character n-gram of a word has a small vector. A text is the average of
its n-gram vectors, and a logistic layer scores the average; vectors and layer
are trained together. A misspelt insult shares most of its n-grams with the
known spelling, so it scores alike without ever being seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.words import LETTERS_AND_DIGITS, LOWER, add_text_columns, text_chunks
from wattline.session import stage

GRAM_BITS = 18
GRAM_SIZES = (4, 5, 6)
# Neutral n-grams added to each average, so that a few odd ones do not decide a short text.
PADDING = 200


@dataclass
class ToxicityModel:
    """What each n-gram adds to the average, with the bias; the layer is already applied to the vectors."""

    gram_logits: np.ndarray
    bias: float


def _gram_codes(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, numbers of the n-grams inside words, boundaries included, and each text's range of them."""
    lowered = LOWER[data]
    spaced = np.insert(np.where(LETTERS_AND_DIGITS[lowered], lowered, 32), offsets, 32).astype(np.uint32)
    starts = offsets + np.arange(len(offsets))
    space = spaced == 32
    hashed, inner = spaced.copy(), np.zeros(len(spaced), bool)
    found = []
    for size in range(2, max(GRAM_SIZES) + 1):
        hashed = hashed[:-1] * np.uint32(0x01000193) + spaced[size - 1:]
        # A space between the first and last byte means that the n-gram leaves its word.
        inner = inner[:-1] | space[size - 2:-1] if size > 2 else inner[:-1]
        if size in GRAM_SIZES:
            at = np.flatnonzero(~inner)
            code = hashed[at]
            code = (code ^ code >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
            found.append((code, np.searchsorted(at, starts)))
    return found


def _gram_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text with their share of the text, and the texts' ranges."""
    grams, shares, sizes = [], [], []
    for chunk in text_chunks(pa.array(texts, pa.string())):
        sizes_found = _gram_codes(chunk.data, chunk.offsets)
        for k in range(len(chunk)):
            own = np.concatenate([codes[at[k]:at[k + 1]] for codes, at in sizes_found])
            found, counts = np.unique(own, return_counts=True)
            grams.append(found.astype(np.int32))
            shares.append((counts / (counts.sum() + PADDING)).astype(np.float32))
            sizes.append(len(found))
    return np.concatenate(grams), np.concatenate(shares), np.r_[0, np.cumsum(sizes)]


def fit_toxicity(texts: list[str], labels: np.ndarray, size: int = 4, epochs: int = 6, batch: int = 64,
                 rate: float = 0.05, min_texts: int = 5, odds: float = 1.0, seed: int = 1) -> ToxicityModel:
    """Train n-gram vectors and the layer above them together, by mini-batches with per-weight step sizes.

    ``odds`` says how much likelier label 1 is outside the sample than inside.
    """
    labels = np.asarray(labels, np.float32)
    if len(texts) == 0 or labels.min() == labels.max():
        prior = float(labels.mean()) if len(texts) else 0.0
        return ToxicityModel(np.zeros(1 << GRAM_BITS, np.float32), float(np.log((prior + 0.01) / (1.01 - prior))))
    grams, shares, offsets = _gram_bags(texts)
    # N-grams of a few texts only would memorise those texts.
    common = np.bincount(grams, minlength=1 << GRAM_BITS)[grams] >= min_texts
    grams, shares, offsets = grams[common], shares[common], np.r_[0, np.cumsum(common)][offsets]
    rng = np.random.default_rng(seed)
    vectors = (rng.standard_normal((1 << GRAM_BITS, size)) * 0.1).astype(np.float32)
    layer, bias = np.ones(size, np.float32), 0.0
    seen_vectors, seen_layer, seen_bias = np.full(vectors.shape, 1e-8, np.float32), np.full(size, 1e-8), 1e-8
    # Averages over thousands of n-grams are small numbers; the scale makes them comparable with the bias.
    scale = np.float32(100)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(texts))
        for first in range(0, len(order), batch):
            rows = order[first:first + batch]
            counts = offsets[rows + 1] - offsets[rows]
            at = np.repeat(offsets[rows] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            own, gram, share = np.repeat(np.arange(len(rows)), counts), grams[at], shares[at] * scale
            hidden = np.stack([np.bincount(own, share * vectors[gram, d], len(rows)) for d in range(size)], 1)
            error = 1 / (1 + np.exp(-np.clip(hidden @ layer + bias, -30, 30))) - labels[rows]
            pull = np.bincount(gram, share * error[own], len(vectors)) / len(rows)
            distinct = np.flatnonzero(pull)
            change = pull[distinct, None] * layer
            seen_vectors[distinct] += change ** 2
            to_layer, to_bias = hidden.T @ error / len(rows), error.mean()
            vectors[distinct] -= step * change / np.sqrt(seen_vectors[distinct])
            seen_layer += to_layer ** 2
            layer = (layer - 0.1 * step * to_layer / np.sqrt(seen_layer)).astype(np.float32)
            seen_bias += to_bias ** 2
            bias -= step * to_bias / np.sqrt(seen_bias)
    logits = vectors @ layer * scale
    logits[np.bincount(grams, minlength=len(logits)) == 0] = 0
    return ToxicityModel(logits.astype(np.float32), float(bias + np.log(odds)))


def train_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                   per_class: int = 2000) -> ToxicityModel:
    """Fit the model on labelled texts: at most ``per_class`` of each label, chosen by a hash of their key.

    The sample is bounded, so its texts may be fitted on the driver; scores
    still follow how common each label is among all labelled texts. Rows
    without a label, or with one other than 0 and 1, teach nothing.
    """
    known = stage(labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("__label")).distinct()
                  .join(docs.select(key), key, "left_semi"), "labels")
    counts = {r["__label"]: r["count"] for r in known.groupBy("__label").count().collect()}
    # A class of up to per_class texts is taken whole, a larger one is thinned by this factor.
    clean, toxic = (max(counts.get(value, 0) / per_class, 1) for value in (0, 1))

    def chosen(value: int) -> DataFrame:
        return known.where(F.col("__label") == value).orderBy(F.xxhash64(key), key).limit(per_class)

    sample = chosen(0).unionByName(chosen(1))
    rows = (docs.join(F.broadcast(sample), key).orderBy(F.xxhash64(key))
            .select(F.coalesce(F.col(text), F.lit("")).alias("text"), "__label").toPandas())
    return fit_toxicity(rows["text"].tolist(), rows["__label"].to_numpy(), odds=toxic / clean)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity`` from 0 to 1 for every text; a NULL or empty text gets what the bias alone gives."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        model, parts = shared.value, [np.zeros(0)]
        for chunk in text_chunks(column):
            total, count = np.zeros(len(chunk)), np.full(len(chunk), PADDING)
            for codes, at in _gram_codes(chunk.data, chunk.offsets):
                total += np.diff(np.r_[0, np.cumsum(model.gram_logits[codes], dtype=np.float64)][at])
                count += np.diff(at)
            parts.append(total / count + model.bias)
        return [pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts), -60, 60))))]

    return add_text_columns(docs, text, [T.StructField("toxicity", T.DoubleType())], compute, keep)
