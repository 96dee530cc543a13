"""Pairs of words one edit apart, by plain comparison of invented words."""

import random

import pytest

from wattline.llm.spellings import group_spellings, near_words


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("crowd", [0, 3, 10**6])
def test_pairs_equal_plain_comparison(spark, crowd):
    dice = random.Random(5)
    words = {"".join(dice.choices("abé", k=dice.randint(6, 9))) for _ in range(500)}
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), crowd).select("a", "b").collect()
    assert sorted(tuple(sorted(r)) for r in found) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_forms_lead_to_their_root(spark):
    text = "separate " * 250 + "seperate " * 50 + "seperat " * 10 + "Seperrat " * 5 + "unlike " * 5 + "short " * 99
    rows = group_spellings(spark.createDataFrame([(text, 1), (None, 2)], "text string, word int")).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == {
        "separate": (None, "separate", 250, 1, None), "seperate": ("separate", "separate", 50, 2, 250),
        "seperat": ("seperate", "separate", 10, 2, 50), "seperrat": (None, "seperrat", 5, 1, None), "unlike": (None, "unlike", 5, 0, None)}
    assert group_spellings(spark.createDataFrame([], "text string")).collect() == []
