"""Words that look like variants of a more frequent word, found among all words of a corpus.

Two words are near if one edit (a character added, dropped or replaced) turns
one into the other. One edit leaves at least one half of the shorter word
whole, at most one place further on in the other word. So the shorter word is
looked up by its two halves, the other by its pieces at those places, and what
meets is compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.session import stage, with_size_check

LETTERS = r"A-Za-zÀ-ÿ"
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000
# A half that more words share than this is looked up together with the rest of the word.
CROWD = 200

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6) -> DataFrame:
    """``word`` and ``n``, how often it occurs: runs of letters of at least ``shortest`` characters, A-Z in lower case."""
    find = regex.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            lowered = Counter()
            for word, n in seen.items():
                lowered[word.translate(LOWER)] += n
            return pa.RecordBatch.from_arrays([pa.array(lowered.keys(), pa.string()), pa.array(lowered.values(), pa.int64())],
                                              names=["word", "n"])

        seen = Counter()
        for batch in batches:
            for body in batch.column(0):
                if body.is_valid:
                    seen.update(find(body.as_py()))
                    if len(seen) > HELD_WORDS:
                        yield packed()
                        seen = Counter()
        yield packed()

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _without_one(rest: Column, numbered: bool) -> Column:
    """Every way to drop one character of a text, with its place if asked."""
    return F.transform(F.sequence(F.lit(1), F.length(rest)), lambda i: F.concat(
        *([i.cast("string"), F.lit(":")] if numbered else []), F.substring(rest, F.lit(1), i - 1), F.substring(rest, i + 1, F.length(rest))))


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """All pairs of words one edit apart, once each: ``a``, ``a_n``, ``b`` and ``b_n`` from distinct ``word`` and ``n``.

    Where more than ``crowd`` words share a half, one edit apart means that the
    rests are equal after one of their characters is dropped, so they are looked
    up by that as well. Few words can share both, however many share the half.
    """
    size = F.length("word")

    def pieces(longer: int | None, shifts: tuple[int, ...]) -> DataFrame:
        """Pieces at the places of the halves of a word that has ``longer`` characters fewer (None: the word's own halves)."""
        short = size - (longer or 0)
        half = F.floor(short / 2).cast("int")
        at = [(part, half * part + shift) for part in (0, 1) for shift in shifts]
        piece = F.explode(F.array(*[F.struct(
            F.lit(part).alias("part"), F.substring("word", first + 1, half).alias("piece"),
            F.concat(F.substring("word", F.lit(1), first), F.substring("word", first + half + 1, size)).alias("rest")) for part, first in at]))
        return words.select("word", "n", short.alias("size"), piece.alias("p")).select("word", "n", "size", "p.*")

    halves = pieces(None, (0,))
    place = ["size", "part", "piece"]
    crowded = with_size_check(stage(halves.groupBy(*place).count().where(F.col("count") > crowd).select(*place, F.lit(True).alias("many")), "crowded"))

    def keyed(rows: DataFrame, more: Column) -> DataFrame:
        keys = F.when(F.col("many"), more).otherwise(F.array(F.lit("")))
        return rows.join(crowded, place, "left").select("word", "n", *place, F.explode(F.array_distinct(keys)).alias("key"))

    rest = F.col("rest")
    left = keyed(halves, F.concat(F.array(rest), _without_one(rest, True)))
    right = keyed(pieces(0, (0,)), _without_one(rest, True)).withColumn("same", F.lit(True)).unionByName(
        keyed(pieces(1, (0, 1)), _without_one(rest, False)).withColumn("same", F.lit(False)))
    met = left.select(F.col("word").alias("a"), F.col("n").alias("a_n"), *place, "key").join(
        right.select(F.col("word").alias("b"), F.col("n").alias("b_n"), *place, "key", "same"), [*place, "key"])
    return (met.where((~F.col("same") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n").distinct())


def _ends(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it over ``word`` and ``form``; each pass doubles the reach."""
    roots = stage(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        on_the_way = stage(further.join(roots.select("root").distinct(), "root", "left_semi"), "further")
        if on_the_way.isEmpty():
            return roots
        roots = stage(roots.join(with_size_check(on_the_way), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(docs: DataFrame, text: str = "text", shortest: int = 6, fewest: int = 5, factor: int = 5,
                    crowd: int = CROWD) -> DataFrame:
    """Every word of at least ``shortest`` letters and ``fewest`` occurrences, and the word it seems to stand for.

    ``n`` counts its occurrences and ``n_near`` the words one edit away.
    ``form`` is the most frequent of those (the smallest on a tie) if it occurs
    at least ``factor`` times as often, else NULL, and ``form_n`` its count.
    ``root`` is the last word reached by going from form to form, or the word
    itself. NULL texts have no words, repeated rows count each time, and an
    empty table gives no rows. Only the text column is read.
    """
    words = stage(count_words(docs, text, shortest).where(F.col("n") >= fewest), "words")
    pairs = near_words(words, crowd)
    way = "struct<word:string,other:string,other_n:long>"
    ways = pairs.select(F.explode(F.array(F.struct("a", "b", "b_n").cast(way), F.struct("b", "a", "a_n").cast(way))).alias("w")).select("w.*")
    near = ways.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    close = -F.col("best.n") >= F.col("n") * factor
    found = stage(words.join(near, "word", "left").select(
        "word", F.when(close, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(close, -F.col("best.n")).alias("form_n")), "spellings")
    roots = _ends(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
