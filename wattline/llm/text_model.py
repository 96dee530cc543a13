"""Log-probability of texts under a language model learned from the corpus.

The model predicts each byte from up to five before it by partial matching. A
trie holds what follows each context of one to five bytes; a byte that is not
known to follow a context is predicted by the next shorter one, at the price of
an escape, and the bytes that the longer context had offered are left out there.
Every context that training holds counts. Short contexts are few and known to
all tasks. Longer ones stay in a table that is dealt by their last bytes: a piece
of text asks it once for each distinct run of bytes, and is scored by the answers.

A word-frequency score stands beside it as a baseline; its counts are asked for
in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.groups import group_edges, single_groups
from wattline.llm.words import LOWER, NOT_SPACE, Chunk, find_words, mix, prefix_hash, span_hash, text_chunks
from wattline.session import stage

# The longest context, in bytes.
DEPTH = 5
# Contexts up to this length are known to all tasks: at most 2**24 pairs of them and a next byte exist.
SHORT = 2
# Text that asks for its chances together, and text for each part of the table of contexts.
PIECE_BYTES = 32 << 20
PART_BYTES = 16 << 20
# Texts that are scored at a time, so that two bytes number them.
MOST_TEXTS = 1 << 16
# Counts that a task gathers before it hands them on.
HELD_COUNTS = 4_000_000
# A byte that UTF-8 never uses marks the end of a text, and the time before it.
END = 255


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted numbers are among the sorted keys, and where."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = np.flatnonzero(keys[place] == wanted)
    return found, place[found]


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct numbers in order. For many numbers, sorting is several times as fast as the set that ``np.unique`` builds."""
    numbers = np.sort(numbers)
    return numbers[group_edges(numbers)[:-1]]


def _summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sum of their counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = group_edges(codes)[:-1]
    return codes[first], np.add.reduceat(n[order], first) if len(codes) else n


@dataclass
class Level:
    """What follows contexts of one length: log10 chances of known bytes, and log10 of what an escape leaves for the others."""

    pairs: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class ByteModel:
    """log10 chances of bytes without any context, and the levels of the trie from the shortest context on."""

    single: np.ndarray
    levels: list[Level]

    def log_chances(self, codes: np.ndarray) -> np.ndarray:
        """log10 chance of the last byte of each number after the bytes before it."""
        logs = self.single[codes & 255]
        for length, level in enumerate(self.levels, 1):
            own = codes & (1 << 8 * (length + 1)) - 1
            escaped, at = _places(level.contexts, own >> 8)
            logs[escaped] += level.escapes[at]
            known, at = _places(level.pairs, own)
            logs[known] = level.chances[at]
        return logs

    def with_longer(self, codes: np.ndarray, n: np.ndarray, last: int) -> ByteModel:
        """This model with further levels, up to contexts of ``last`` bytes, from how often each code occurs.

        An escape from a context is as likely as if each kind of byte after it
        had been seen once more in its place.
        """
        model = ByteModel(self.single, list(self.levels))
        for length in range(len(self.levels) + 1, last + 1) if len(codes) else ():
            pairs, seen = _summed(codes & (1 << 8 * (length + 1)) - 1, n)
            edges = group_edges(pairs >> 8)
            first, kinds = edges[:-1], np.diff(edges)
            whole = np.add.reduceat(seen, first) + kinds
            # The shorter context's chances of the bytes not offered here are scaled up to what the escape leaves.
            others = 1 - np.add.reduceat(10 ** model.log_chances(pairs), first)
            escapes = np.log10(kinds / whole / np.maximum(others, 1e-9))
            model.levels.append(Level(pairs, np.log10(seen / np.repeat(whole, kinds)), pairs[first] >> 8, escapes))
        return model


def _byte_contexts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end, with the bytes before it in one number; and each text's range."""
    text = np.insert(chunk.data, np.repeat(chunk.offsets, DEPTH), END)
    codes = np.zeros(len(text) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        codes <<= 8
        codes |= text[k:len(codes) + k]
    # Several marks stand after a text; only the first is its end.
    ends = chunk.offsets[1:] + DEPTH * np.arange(len(chunk))
    use = np.ones(len(codes), bool)
    use[ends[:, None] + np.arange(1, DEPTH)] = False
    return codes[use], chunk.offsets + np.arange(len(chunk.offsets))


def _code_parts(codes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each code: those with the same last bytes before the next one share it, so a part knows its contexts whole."""
    last = (codes >> 8 & (1 << 8 * (SHORT + 1)) - 1).astype(np.uint64)
    return ((mix(last + np.uint64(1)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _word_parts(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _dealt(part: np.ndarray, parts: int, **columns: np.ndarray) -> dict[str, list[bytes]]:
    """The values of each part packed, in the order given."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return {name: [c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for name, c in ((n, x[order]) for n, x in columns.items())}


def _packed_rows(columns: dict[str, list[bytes]], **more: pa.Array) -> pa.RecordBatch:
    """One row for each part that holds anything."""
    some = [k for k, row in enumerate(zip(*columns.values(), strict=True)) if any(row)]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *[pa.array([c[k] for k in some], pa.binary()) for c in columns.values()],
                                       *[pa.array([v] * len(some), pa.int64()) for v in more.values()]], names=["part", *columns, *more])


def _unpacked(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def count_bytes(texts: DataFrame, parts: int = 32) -> DataFrame:
    """How often each byte follows each ``DEPTH`` bytes: packed ``codes`` and counts ``n``, by ``part`` of the table.

    A code may come more than once; its counts add up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in batches:
            for chunk in text_chunks(batch.column(0), 4 << 20):
                waiting.append(np.unique(_byte_contexts(chunk)[0], return_counts=True))
                if sum(len(x) for x, _ in waiting) > HELD_COUNTS:
                    codes, n = _summed(*(np.concatenate(x) for x in zip((codes, n), *waiting, strict=True)))
                    waiting = []
                    if len(codes) > HELD_COUNTS:
                        yield _packed_rows(_dealt(_code_parts(codes, parts), parts, codes=codes, n=n))
                        codes, n = codes[:0], n[:0]
        codes, n = _summed(*(np.concatenate(x) for x in zip((codes, n), *waiting, strict=True)))
        if len(codes):
            yield _packed_rows(_dealt(_code_parts(codes, parts), parts, codes=codes, n=n))

    return texts.mapInArrow(count, "part int, codes binary, n binary")


def train_byte_model(counts: DataFrame) -> ByteModel:
    """The levels of short contexts from ``count_bytes``; without any text all bytes are equally likely."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, n = _summed(_unpacked(batch.column(1)) & (1 << 8 * (SHORT + 1)) - 1, _unpacked(batch.column(2)))
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], names=["code", "n"])

    rows = counts.mapInArrow(shorten, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    codes, n = rows["code"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    seen = np.bincount(codes & 255, n, 256)
    kinds = np.count_nonzero(seen)
    chance = np.where(seen > 0, seen, max(kinds, 1) / max(256 - kinds, 1))
    return ByteModel(np.log10(chance / chance.sum()), []).with_longer(codes, n, SHORT)


def _piece_questions(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes and words of a piece of text, in order."""
    found = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
    for column in texts.chunks:
        for chunk in text_chunks(column):
            for own, new in zip(found, (_byte_contexts(chunk)[0], _word_hashes(chunk)[0]), strict=True):
                own.append(_distinct(new))
                # Repeats go early, so that no more is held than about twice what is distinct.
                if sum(map(len, own[1:])) > max(len(own[0]), 1 << 20):
                    own[:] = [_distinct(np.concatenate(own))]
    codes, words = (_distinct(np.concatenate(own)) for own in found)
    return codes, words


def _text_sums(codes: np.ndarray, chances: np.ndarray, asked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's chances: ``asked`` holds its codes, ``codes`` all of them in order.

    A code fills six bytes of a number, so the text it stands in fits beside it.
    Sorted together, equal codes are looked up once, and in order.
    """
    texts = len(offsets) - 1
    placed = np.sort(asked.view(np.uint64) << np.uint64(16) | np.repeat(np.arange(texts, dtype=np.uint64), np.diff(offsets)))
    found = (placed >> np.uint64(16)).view(np.int64)
    edges = group_edges(found)
    own = chances[np.searchsorted(codes, found[edges[:-1]])]
    return np.bincount((placed & np.uint64(MOST_TEXTS - 1)).view(np.int64), np.repeat(own, np.diff(edges)), texts)


def score_pieces(texts: DataFrame, counts: DataFrame, word_counts: DataFrame, parts: int) -> DataFrame:
    """``kept`` and the scores of every text, by ``count_bytes`` and ``count_words`` in as many ``parts``.

    Texts with an equal ``piece`` are scored together; they stand together in
    ``texts``, in the order of ``row``. ``word_logs`` sums log10(c + 0.5) over the
    words of a text, c being a word's count.
    """
    shared = texts.sparkSession.sparkContext.broadcast(train_byte_model(counts))

    def deal_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_numpy()
            yield _packed_rows(_dealt(_word_parts(words, parts), parts, words=words, word_n=batch.column("n").to_numpy()))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in single_groups(batches, "piece"):
            codes, words = _piece_questions(table.column("text"))
            yield _packed_rows({**_dealt(_code_parts(codes, parts), parts, codes=codes), **_dealt(_word_parts(words, parts), parts, words=words)},
                               piece=table.column("piece")[0].as_py(), first=table.column("row")[0].as_py())

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The counts of a part come first, so its questions are answered one by one, however many there are.
        known, now, model = [], None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["part"] != now:
                    known, now, model = [], row["part"], None
                if row["piece"] is None:
                    known.append(row)
                    continue
                if model is None:
                    read = lambda name: np.frombuffer(b"".join([r[name] or b"" for r in known]), np.int64)
                    model = shared.value.with_longer(*_summed(read("codes"), read("n")), DEPTH)
                    words, n = _summed(read("words"), read("word_n"))
                    known = []
                asked, times = np.frombuffer(row["words"], np.int64), np.zeros(len(row["words"]) // 8, np.int64)
                if len(words):
                    own, at = _places(words, asked)
                    times[own] = n[at]
                found.append((row["piece"], row["first"], now, model.log_chances(np.frombuffer(row["codes"], np.int64)).tobytes(), times.tobytes()))
            if found:
                columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                    columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                                                 names=["piece", "first", "part", "chances", "times"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in single_groups(batches, "piece"):
            # Texts come first, then the answers by the row they were asked from.
            texts_end = table.column("first").null_count
            own, answers = table.slice(0, texts_end), table.slice(texts_end)
            # A piece that was read by several tasks asked several times, each time for the texts from one row on.
            edges = group_edges(answers.column("first").to_numpy())
            firsts = answers.column("first").to_numpy()[edges[:-1]]
            asker = np.searchsorted(firsts, own.column("row").to_numpy(), "right") - 1
            for k in range(len(firsts)):
                yield from score(own.filter(pa.array(asker == k)) if len(firsts) > 1 else own, answers.slice(edges[k], edges[k + 1] - edges[k]))

    def score(own: pa.Table, answers: pa.Table) -> Iterator[pa.RecordBatch]:
        codes, words = _piece_questions(own.column("text"))
        # Answers come in the order in which the questions were dealt.
        chances, times = np.zeros(len(codes)), np.zeros(len(words), np.int64)
        chances[np.argsort(_code_parts(codes, parts), kind="stable")] = _unpacked(answers.column("chances"), np.float64)
        times[np.argsort(_word_parts(words, parts), kind="stable")] = _unpacked(answers.column("times"))
        logs = np.log10(times + 0.5)
        for batch in own.select(["kept", "text"]).to_batches(MOST_TEXTS):
            for chunk in text_chunks(batch.column(1)):
                asked, at = _byte_contexts(chunk)
                hashes, offsets = _word_hashes(chunk)
                order = np.argsort(hashes)
                word = np.empty(len(hashes), np.int64)
                word[order] = np.searchsorted(words, hashes[order])
                sums = [_text_sums(codes, chances, asked, at), *[np.diff(np.r_[0, np.cumsum(x)][offsets]) for x in (times[word] > 0, logs[word])]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.array(sums[0]), pa.array(np.diff(offsets)), pa.array(sums[1]), pa.array(sums[2])],
                    names=["kept", "model_score", "n_words", "n_known", "word_logs"])

    known = counts.unionByName(word_counts.mapInArrow(deal_words, "part int, words binary, word_n binary"), allowMissingColumns=True)
    asked = texts.select("piece", "row", "text").mapInArrow(ask, "part int, codes binary, words binary, piece long, first long")
    answers = (known.unionByName(asked, allowMissingColumns=True).repartition(parts, "part").sortWithinPartitions("part", F.col("piece").asc_nulls_first())
               .mapInArrow(answer, "piece long, first long, part int, chances binary, times binary"))
    kind = texts.schema["kept"].dataType.simpleString()
    return (texts.select("piece", "row", "kept", "text").unionByName(answers, allowMissingColumns=True).repartition("piece")
            .sortWithinPartitions("piece", F.col("first").asc_nulls_first(), "part").mapInArrow(add_up, f"kept {kind}, model_score double, n_words long, n_known long, word_logs double"))


def _word_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[chunk.data]
    words = find_words(data, chunk.offsets, NOT_SPACE)
    return span_hash(prefix_hash(data), words.starts, words.ends).view(np.int64), words.offsets


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs, by its fingerprint: ``word`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [_word_hashes(chunk)[0] for chunk in text_chunks(batch.column(0))]
            words, n = np.unique(np.concatenate([np.zeros(0, np.int64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every text of ``docs`` by models learned from all texts of ``training``.

    Adds ``model_score``, the byte model's log10 probability of the text with
    its end, and the word baseline: ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training holds), ``train_tokens`` and
    ``word_score``, the sum of log10((c + 0.5) / (N + 0.5 * (V + 1))) for a
    token's count c among N training tokens, V of them distinct. NULL texts
    count as empty. Without training texts nothing is known and all tokens are
    equally likely.
    """
    learned = training.select(F.col(text).cast("string"))
    word_counts = stage(count_words(learned), "word-counts")
    ends, trained = learned.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    totals = word_counts.agg(F.sum("n"), F.count("*")).first()
    n, distinct = (totals[0] or 0) + ends, totals[1] + (ends > 0)
    names = ("model_score", "n_tokens", "n_known", "train_tokens", "word_score")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    source = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("kept"), F.monotonically_increasing_id().alias("row"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, held = 0, PIECE_BYTES
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                if held >= PIECE_BYTES:
                    piece, held = batch.column(1)[chunk.first].as_py(), 0
                held += len(chunk.data)
                rows = batch.slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(chunk), piece))], names=["kept", "row", "text", "piece"])

    texts = stage(source.mapInArrow(cut, source.withColumn("piece", F.col("row")).schema), "pieces")
    size = (trained or 0) + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    parts = max(32, -(-size // PART_BYTES))
    scored = score_pieces(texts, stage(count_bytes(learned, parts), "byte-counts"), word_counts, parts)
    # The end of a text is a token too.
    tokens, whole = F.col("n_words") + 1, float(np.log10(n + 0.5 * (distinct + 1)))
    return scored.select("kept.*", "model_score", tokens.alias("n_tokens"), (F.col("n_known") + int(ends > 0)).alias("n_known"),
                         F.lit(n).cast("long").alias("train_tokens"),
                         (F.col("word_logs") + float(np.log10(ends + 0.5)) - tokens * whole).alias("word_score")).drop("_")
