"""The byte model against plain Python, on a corpus in which most contexts are rare."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from wattline.llm.text_model import MOST_TEXTS, _text_sums, score_texts


def log_chances(training, text):
    """log10 chance of ``text`` with its end after ``training``, which says how often each text occurs."""
    after = defaultdict(Counter)
    for other, times in training.items():
        body = b"\xff" * 5 + other.encode() + b"\xff"
        for i in range(5, len(body)):
            for k in range(6):
                after[body[i - k:i]][body[i]] += times

    def chance(context, byte):
        seen = after.get(context)
        if seen is None:
            return chance(context[1:], byte)
        whole = seen.total() + len(seen)
        if byte in seen:
            return seen[byte] / whole
        if not context:
            return len(seen) / whole / (256 - len(seen))
        return len(seen) / whole * chance(context[1:], byte) / (1 - sum(chance(context[1:], x) for x in seen))

    body = b"\xff" * 5 + text.encode() + b"\xff"
    return sum(math.log10(chance(body[i - 5:i], body[i])) for i in range(5, len(body)))


def test_contexts_seen_once_count_in_a_large_corpus(spark):
    training = {"river and stone " * 60: 4000, "a quick brown fox jumps over lazy dogs": 1, "жук, äpfel": 1}
    asked = ["a quick brown fox", "brown dogs jump over a river", "жук", "", "river and stone", "Q"]
    corpus = spark.createDataFrame([(t,) for t, times in training.items() for _ in range(times)], "text string")
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r["doc_id"]: r["model_score"] for r in score_texts(docs, corpus).collect()}
    assert found == pytest.approx({k: log_chances(training, text) for k, text in enumerate(asked)}, rel=1e-6)


def test_chances_add_up_for_as_many_texts_as_are_scored_at_a_time(spark):
    codes, chances = np.array([5, 7, (1 << 48) - 1]), np.array([-1.0, -2.0, -4.0])
    asked = np.tile([(1 << 48) - 1, 5, 5, 7], MOST_TEXTS // 2)
    offsets = np.r_[np.arange(MOST_TEXTS) * 2, len(asked)]
    assert _text_sums(codes, chances, asked, offsets).tolist() == [-5.0, -3.0] * (MOST_TEXTS // 2)
