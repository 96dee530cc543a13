"""Language labels on small invented texts: long ones, mixed ones, and many languages."""

import numpy as np

from wattline.llm import languages
from wattline.llm.languages import label_languages, train_languages


def invented_language(seed, words=150):
    """Words over an alphabet of a few syllables that only this invented language has."""
    rng = np.random.default_rng(seed)
    syllables = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 3)) for _ in range(12)]
    return ["".join(rng.choice(syllables, 2)) for _ in range(words)]


def test_more_languages_than_a_byte_can_count(spark):
    names = [f"l{k:03}" for k in range(300)]
    rows = [(k, " ".join(invented_language(k)), name) for k, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = label_languages(docs, train_languages(docs), keep=["lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 297


def test_a_long_text_is_labelled_as_in_one_piece(spark, monkeypatch):
    a, b = invented_language(1), invented_language(2)
    docs = spark.createDataFrame([(" ".join(a), "a"), (" ".join(b), "b")], "text string, lang string")
    model = train_languages(docs)
    rng, text, spans = np.random.default_rng(3), [], []
    for k in range(40):
        words = (a, b)[k % 2]
        spans.append(("ab"[k % 2], len(text), len(text) + 499))
        text += list(rng.choice(words, 500))
    data = np.frombuffer(" ".join(text).encode(), np.uint8)
    offsets = np.array([0, len(data)])
    whole = languages._label_words(model, data, offsets, 12.0)[1]
    monkeypatch.setattr(languages, "PATH_SCORES", 5000)
    assert np.array_equal(languages._label_words(model, data, offsets, 12.0)[1], whole)
    monkeypatch.setattr(languages, "STRETCH", 10**6)
    assert np.array_equal(languages._label_words(model, data, offsets, 12.0)[1], whole)
    row = label_languages(spark.createDataFrame([(" ".join(text),)] * 2, "text string"), model).collect()[1]
    assert row["lang_pred"] == "a" and [tuple(s) for s in row["spans"]] == spans
