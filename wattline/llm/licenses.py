"""Licence names and licence texts inside documents.

A match counts only if the wording's key phrase stands whole, so wordings are
indexed by the rarest word of that phrase, as counted over the whole corpus. A
document's occurrences of the word say where a wording would have to begin;
there its other words are compared in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.words import (LETTERS_AND_DIGITS, LOWER, Words, add_text_columns, find_words, prefix_hash, span_hash,
                                text_chunks)

# Names of licences: label and the words that stand together.
NAMES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

# Openings of licence texts and notices: label, wording, key phrase.
WORDINGS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", "permission is hereby granted free of charge"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
     "except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", "general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted", "with or without fee is hereby granted"),
    ("cc", "this work is licensed under a creative commons attribution", "creative commons attribution"),
]

MATCHES = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()),
                              ("coverage", pa.float64())]))


@dataclass
class Wording:
    label: str
    kind: str
    words: np.ndarray
    key: slice
    anchor: int


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    lowered = LOWER[data]
    words = find_words(lowered, offsets, LETTERS_AND_DIGITS)
    return words, span_hash(prefix_hash(lowered), words.starts, words.ends)


def _hash_phrase(phrase: str) -> np.ndarray:
    data = np.frombuffer(phrase.encode(), np.uint8)
    return _hashed_words(data, np.array([0, len(data)]))[1]


def _finder(wanted: np.ndarray) -> np.ndarray:
    """A table by the low 16 bits of a word's fingerprint that holds every wanted word."""
    table = np.zeros(1 << 16, bool)
    table[wanted & np.uint64(0xFFFF)] = True
    return table


def index_licenses(docs: DataFrame, text: str = "text") -> list[Wording]:
    """Index each wording by the word of its key phrase that the fewest documents hold."""
    phrases = [(label, "name", phrase, phrase) for label, phrase in NAMES] + [(a, "text", b, c) for a, b, c in WORDINGS]
    vocabulary = np.unique(np.concatenate([_hash_phrase(x[2]) for x in phrases]))
    table = _finder(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                words, hashes = _hashed_words(chunk.data, chunk.offsets)
                at = np.flatnonzero(table[hashes & np.uint64(0xFFFF)])
                place = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
                known = vocabulary[place] == hashes[at]
                pairs = np.unique(words.owner()[at[known]] * len(vocabulary) + place[known])
                total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], names=["word", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word long, n long")
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect():
        frequency[row["word"]] = row["n"]
    index = []
    for label, kind, phrase, key in phrases:
        words = _hash_phrase(phrase)
        first = phrase[:phrase.index(key)].count(" ")
        place = slice(first, first + len(key.split()))
        rarity = frequency[np.searchsorted(vocabulary, words[place])]
        index.append(Wording(label, kind, words, place, first + int(rarity.argmin())))
    return index


def scan_licenses(docs: DataFrame, index: list[Wording], text: str = "text", keep: list[str] | None = None,
                  least: float = 0.5) -> DataFrame:
    """Add ``n_words`` and ``license_matches`` for every text; NULL and empty texts have none.

    A match names its licence, whether a ``name`` or a licence ``text`` was
    found, the word it starts at (from 0), and the share of the wording's words
    that stand in place: all for names, at least ``least`` for texts.
    """
    table = _finder(np.array([w.words[w.anchor] for w in index]))

    def compute(column: pa.Array) -> list[pa.Array]:
        counts, found = [np.zeros(0, np.int64)], [(np.zeros(0, np.int64),) * 4]
        for chunk in text_chunks(column):
            words, hashes = _hashed_words(chunk.data, chunk.offsets)
            counts.append(words.counts())
            at = np.flatnonzero(table[hashes & np.uint64(0xFFFF)])
            owner = np.searchsorted(words.offsets, at, "right") - 1
            for number, wording in enumerate(index):
                mine = hashes[at] == wording.words[wording.anchor]
                starts, own = at[mine] - wording.anchor, owner[mine]
                begin, end = words.offsets[own], words.offsets[own + 1]
                place = starts[:, None] + np.arange(len(wording.words))
                inside = (place >= begin[:, None]) & (place < end[:, None])
                same = inside & (hashes[np.clip(place, 0, max(len(hashes) - 1, 0))] == wording.words) if len(starts) else inside
                coverage = same.mean(1)
                good = same[:, wording.key].all(1) & (coverage >= least)
                found.append((own[good] + chunk.first, np.full(good.sum(), number), np.maximum(starts - begin, 0)[good],
                              coverage[good]))
        own, number, start, coverage = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((number, start, own))
        number = number[order].astype(int)
        labels, kinds = np.array([w.label for w in index], object), np.array([w.kind for w in index], object)
        entries = pa.StructArray.from_arrays(
            [pa.array(labels[number], pa.string()), pa.array(kinds[number], pa.string()), pa.array(start[order].astype(np.int64)),
             pa.array(coverage[order].astype(float))], fields=list(MATCHES.value_type))
        where = np.searchsorted(own[order], np.arange(len(column) + 1)).astype(np.int32)
        return [pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(pa.array(where), entries)]

    match = T.StructType([T.StructField("label", T.StringType()), T.StructField("kind", T.StringType()),
                          T.StructField("first_word", T.LongType()), T.StructField("coverage", T.DoubleType())])
    fields = [T.StructField("n_words", T.LongType()), T.StructField("license_matches", T.ArrayType(match))]
    return add_text_columns(docs, text, fields, compute, keep)
