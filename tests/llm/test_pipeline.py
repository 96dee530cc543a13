"""The corpus pipeline on small invented documents: each stage's decisions, odd rows and empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, slot string, component_id string, lang_pred string, n_hit string"


def invented_documents():
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(500)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(60)]
    leaked = " ".join(texts[50].split(" ")[10:25])
    texts += [texts[3], texts[3] + " end", f"{texts[51]} {leaked} {texts[52]}", None, "", "123 456 !!"]
    rows = [(k, text, "xx" if k % 3 else None, ["web", "books", None][0 if k % 10 else 1 + k // 10 % 2], "a", "b", "c", "d")
            for k, text in enumerate(texts)]
    return [*rows, rows[5], rows[5]], leaked


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, leaked = invented_documents()
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    items = [(1, f"ask {leaked} now"), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, folder):
    rows, _ = invented_documents()
    result = corpus_pipeline.run(spark, folder)
    found = result.collect()
    # Copies of document 3, both holders of the benchmark passage, and texts without a letter are gone; all others stay.
    assert {r["doc_id"] for r in found} == {r[0] for r in rows} - {50, 60, 61, 62, 63, 64, 65}
    texts = {r[0]: r[1] for r in rows}
    assert all(r["text"] == texts[r["doc_id"]] and r["lang"] == "xx" for r in found)
    sizes = Counter(r["shard"] for r in found)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1


def test_a_copy_with_an_appended_paragraph_goes(spark, folder):
    words = [f"w{k}" for k in range(215)]
    texts = [" ".join(words[:100]), " ".join(words[:115]), " ".join(words[60:160]), " ".join(words[160:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.near_copies(spark, docs, folder).collect()) == [0, 2, 3]


def test_documents_stay_where_no_language_is_labelled(spark, folder):
    texts = ["the river", "река", None, "", "123 !!"]
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = corpus_pipeline.language(spark, docs, folder).collect()
    assert sorted((r["doc_id"], r["lang"]) for r in found) == [(0, None), (1, None)]


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.count() == 0, name
        if name != "shards":
            assert out.columns == docs.columns, name
