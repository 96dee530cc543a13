"""Encoding texts into the tokens of a byte-pair vocabulary, and decoding them again.

The vocabulary comes from a tokenizer file. A text is normalised and split into
words; each word starts as single bytes, and pairs of neighbours are merged in
the order of their rank. The words that a task has not met before are merged
together: an index maps every pair to all its places in them, the active pair
of the lowest rank is merged wherever it stands, and only the pairs beside
those places change in the index.
"""

from __future__ import annotations

import json
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.words import add_text_columns

# Characters of text whose new words are merged together, and words that a task remembers.
BLOCK_CHARS = 1 << 20
KNOWN_WORDS = 500_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary: printable ones for themselves, the others from U+0100 on."""
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


@dataclass
class BytePairs:
    """A vocabulary: how texts split into words, the first token of each byte, and the merges by rank."""

    special: dict[str, int]
    split: str
    inner: list[int]
    final: list[int]
    merges: list[tuple[int, int, int]]
    tokens: dict[int, str]

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read a tokenizer file of this kind: lower case, words found by a pattern, word ends marked by a suffix."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, splitter = content["model"], content["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in content["normalizer"]["normalizers"]], [s["type"] for s in splitter]
        if model["type"] != "BPE" or kinds != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]) or content["decoder"]:
            raise ValueError(f"{path} is a tokenizer of another kind")
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        parts = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = {a + b: rank for rank, (a, b) in enumerate(parts)}
        # Merging by rank everywhere at once is right only if no merge waits for a later one.
        if len(made) < len(parts) or any(made.get(part, -1) > rank for rank, pair in enumerate(parts) for part in pair):
            raise ValueError(f"{path} has merges that are not in the order of their making")
        signs = byte_characters()
        return cls(special, splitter[0]["pattern"]["Regex"], [ids[s] for s in signs], [ids[s + suffix] for s in signs],
                   [(ids[a], ids[b], ids[a + b]) for a, b in parts], {i: t for t, i in [*ids.items(), *special.items()]})


def merge_words(words: Iterable[bytes], pairs: BytePairs, ranks: dict[int, int]) -> list[list[int]]:
    """The tokens of each word. ``ranks`` gives the rank of a pair by both its tokens in one number."""
    # All words in one row of tokens, with a gap before and after each.
    gap = -1
    row, starts = [gap], []
    for word in words:
        starts.append(len(row))
        row += [pairs.inner[b] for b in word[:-1]]
        row += [pairs.final[word[-1]], gap]
    before, after = list(range(-1, len(row) - 1)), list(range(1, len(row) + 1))
    places = defaultdict(list)
    for place, (a, b) in enumerate(zip(row, row[1:])):
        if a != gap and b != gap and (rank := ranks.get(a << 32 | b)) is not None:
            places[rank].append(place)
    active = list(places)
    heapify(active)
    while active:
        rank = heappop(active)
        a, b, whole = pairs.merges[rank]
        for place in sorted(places.pop(rank)):
            gone = after[place]
            if row[place] != a or row[gone] != b:
                continue
            row[place], row[gone] = whole, None
            after[place] = last = after[gone]
            before[last] = place
            first = before[place]
            for left, x, y in ((first, row[first], whole), (place, whole, row[last])):
                if x != gap and y != gap and (new := ranks.get(x << 32 | y)) is not None:
                    if new not in places:
                        heappush(active, new)
                    places[new].append(left)
    ends = [*starts[1:], len(row)]
    return [[t for t in row[a:b - 1] if t is not None] for a, b in zip(starts, ends)]


class Encoder:
    """Tokens of one task's texts; words met before are looked up."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(pairs.merges)}
        # Tokens as packed 32-bit numbers.
        self.known: dict[str, bytes] = {}
        self.find = regex.compile(pairs.split).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, pairs.special)) + ")") if pairs.special else None

    def _parts(self, text: str) -> Iterator[str]:
        """A long text in parts that end before white space, where no word goes on."""
        first = 0
        while len(text) - first > BLOCK_CHARS and (cut := regex.compile(r"\s").search(text, first + BLOCK_CHARS)):
            yield text[first:cut.start()]
            first = cut.start()
        yield text[first:]

    def words(self, text: str) -> list[str]:
        """Words of a text; special tokens stand among them as they are."""
        found = []
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                found.append(part)
            elif part:
                # Characters are lowered one by one, so a sigma at the end of a word is one like any other.
                found += self.find(part.lower() if part.isascii() else normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def _learn(self, words: Iterable[str]) -> None:
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        for word, tokens in zip(new, merge_words([w.encode() for w in new], self.pairs, self.ranks)):
            self.known[word] = array("i", tokens).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        tokens, ends, block, held = bytearray(), [0], [], 0

        def settle() -> None:
            if len(self.known) > KNOWN_WORDS or not self.known:
                self.known = {s: array("i", [i]).tobytes() for s, i in self.pairs.special.items()}
            self._learn(w for words, _ in block for w in words)
            for words, last in block:
                tokens.extend(b"".join([self.known[word] for word in words]))
                if last:
                    ends.append(len(tokens) // 4)
            block.clear()

        for text in texts:
            *parts, rest = self._parts(text.as_py() or "")
            for part, last in [*((p, False) for p in parts), (rest, True)]:
                block.append((self.words(part), last))
                held += len(part)
                if held >= BLOCK_CHARS:
                    settle()
                    held = 0
        settle()
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.frombuffer(tokens, np.int32))).cast(pa.list_(pa.int32()))


def encode_texts(docs: DataFrame, pairs: BytePairs, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, the tokens of each whole text.

    NULL and empty texts, and texts of white space, have none. The name of a
    special token inside a text becomes that token. Equal texts get equal
    tokens, and rows with equal keys are encoded each for itself. A column
    named ``token_ids`` gives way to the new one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)
    encoders: list[Encoder] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not encoders:
            encoders.append(Encoder(shared.value))
        return [encoders[0].encode(texts)]

    return add_text_columns(docs, text, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], compute, keep)


def decode_tokens(docs: DataFrame, pairs: BytePairs, tokens: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``: the names of the tokens in ``tokens``, with blanks between them; NULL gives NULL.

    The vocabulary's names keep the marks of word ends and stand for bytes, as
    its own decoder gives them. A token outside the vocabulary is left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs.tokens)
    kept = [c for c in docs.columns if c != "decoded_text"]
    schema = T.StructType([*docs.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, T.StructField("decoded_text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value
        for batch in batches:
            texts = []
            for row in batch.column(tokens):
                ids = row.values
                texts.append(None if ids is None else " ".join([names[i] for i in ids.to_numpy().tolist() if i in names]))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.string())], names=[*kept, "decoded_text"])

    return docs.mapInArrow(run, schema)
