"""Operators on text against plain Python, on small invented texts with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import passages
from wattline.llm.decontaminate import find_benchmark_passages
from wattline.llm.languages import label_languages, train_languages
from wattline.llm.licenses import index_licenses, scan_licenses
from wattline.llm.near_documents import keep_one_of_each_group, near_documents
from wattline.llm.passages import remove_repeated_passages
from wattline.llm.text_model import count_bytes, score_texts, train_byte_model
from wattline.llm.toxicity import score_toxicity, train_toxicity

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern):
    return pattern.findall((text or "").translate(LOWER))


def invented_texts():
    """Invented texts: random words, exact and near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéñßйж") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 9, 20, 60, 300]))) for _ in range(60)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(30))
    for k in range(12):
        base = texts[k + 20].split(" ")
        for _ in range(max(1, len(base) // rng.choice([25, 60]))):
            base[rng.randrange(len(base))] = rng.choice(vocabulary)
        texts.append(" ".join(base))
        texts.append(texts[k].upper() + "\n" + passage)
    texts += [texts[7], texts[7], passage, "", None, " \t ", "..!", "x", "a a a a a a a a a a", "word " * 3000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "other") for k, text in invented_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_near_documents_equal_all_pairs(docs, empty):
    sets = {k: {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))}
            for k, text in invented_texts() for w in [words(text, SPACED)]}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_documents(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(set(group.values())) <= len(group) - 5
    kept = keep_one_of_each_group(docs.unionByName(docs.where("doc_id = 3")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert near_documents(empty).count() == 0


@pytest.mark.parametrize("length", [50, 200])
def test_repeated_passages_equal_byte_by_byte(docs, empty, length):
    least = {}
    for k, text in invented_texts():
        body = (text or "").encode()
        for i in range(len(body) - length + 1):
            least.setdefault(body[i:i + length], k)
    expected = {}
    for k, text in invented_texts():
        body = (text or "").encode()
        gone = set()
        for i in range(len(body) - length + 1):
            if least[body[i:i + length]] < k:
                gone.update(range(i, i + length))
        expected[k] = bytes(b for i, b in enumerate(body) if i not in gone)
    found = {r["doc_id"]: bytes(r["kept_bytes"]) for r in remove_repeated_passages(docs, length=length).collect()}
    assert found == expected
    assert remove_repeated_passages(empty).count() == 0


def test_sorting_in_small_slices_finds_the_same_repeats(monkeypatch):
    rng = np.random.default_rng(1)
    body = rng.integers(97, 99, 40_000).astype(np.uint8)
    runs = passages.Runs(rng.integers(0, 50, 400), np.zeros(400, np.int64), np.arange(400) * 100, np.full(400, 100), body)
    seen = {}
    for slice_bytes, sort_bytes in ((1 << 20, 1 << 20), (350, 1000)):
        monkeypatch.setattr(passages, "SLICE_BYTES", slice_bytes)
        monkeypatch.setattr(passages, "SORT_BYTES", sort_bytes)
        seen[slice_bytes] = {(d, k) for b in runs.repeats(np.arange(400), 12)
                             for d, f, e in zip(*(b.column(n).to_pylist() for n in ("doc", "first", "end"))) for k in range(f, e)}
    assert seen[350] == seen[1 << 20] != set()


def test_benchmark_passages_equal_every_window(spark, docs, empty):
    texts = dict(invented_texts())
    items = [(1, " ".join(texts[20].split(" ")[2:17])), (2, "x"), (3, None), (4, ""), (5, texts[79]), (5, texts[79]), (None, texts[21])]
    windows = {}
    for item, text in items:
        own = words(text, ALNUM)
        for i in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    expected = {}
    for k, text in texts.items():
        own, hit, met = words(text, ALNUM), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    met |= windows[tuple(own[i:i + size])]
        expected[k] = (len(own), len(hit), sorted(str(x) for x in met if x is not None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["benchmark_items"]) for r in find_benchmark_passages(docs, benchmark).collect()}
    assert found == expected
    assert sum(hit > 0 for _, hit, _ in found.values()) > 2
    assert find_benchmark_passages(empty, benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_word_baseline_and_byte_model(docs, empty):
    training = docs.where("doc_id % 4 <> 0")
    counts = Counter(w for k, text in invented_texts() if k % 4 for w in [*words(text, SPACED), None])
    total = sum(counts.values())
    whole = math.log10(total + 0.5 * (len(counts) + 1))
    rows = {r["doc_id"]: r for r in score_texts(docs, training).collect()}
    for k, text in invented_texts():
        own = [*words(text, SPACED), None]
        assert (rows[k]["n_tokens"], rows[k]["n_known"], rows[k]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert rows[k]["word_score"] == pytest.approx(sum(math.log10(counts[w] + 0.5) - whole for w in own))
        assert rows[k]["model_score"] < 0
    # A repeated word is easier to predict than as many random bytes.
    assert rows[len(rows) - 1]["model_score"] / 15000 > rows[20]["model_score"] / len(invented_texts()[20][1].encode())
    assert score_texts(docs, empty).where("n_known > 0").count() == 0
    assert score_texts(empty, training).count() == 0


def test_languages_of_mixed_and_odd_texts(spark):
    english, russian = "the cat and the dog went to the house with the garden", "кошка и собака пошли в дом с большим садом"
    spanish = "el gato y el perro fueron a la casa con el jardín"
    rows = [(k, text, lang) for k in range(9) for text, lang in [(english, "en"), (spanish, "es"), (russian, "ru")]]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "the dog and the cat", "en"), (2, "el perro y el gato", "es"), (3, "собака и кошка", "ru"), (4, None, "und"),
             (5, "", "und"), (6, "12 345 !!", "und"), (7, f"{english} {english} {spanish}", "en")]
    found = {r["doc_id"]: r for r in label_languages(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()}
    assert {k: r["lang_pred"] for k, r in found.items()} == {k: lang for k, _, lang in asked}
    assert [tuple(s) for s in found[7]["spans"]] == [("en", 0, 23), ("es", 24, 35)]
    nothing = train_languages(spark.createDataFrame([], "text string, lang string"))
    assert label_languages(spark.createDataFrame(asked, "doc_id long, text string, lang string"), nothing).where("lang_pred <> 'und'").count() == 0


def test_license_names_and_texts(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    rows = [(1, "MIT License. Some MIT license"), (2, f"x {grant} documentation files"), (3, None), (4, "license mit"),
            (5, "GNU General Public License"), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(m["label"], m["kind"], m["first_word"]) for m in r["license_matches"]]
             for r in scan_licenses(docs, index_licenses(docs)).collect()}
    assert found == {1: [("mit", "name", 0), ("mit", "name", 3)], 2: [("mit", "text", 1)], 3: [], 4: [], 5: [("gpl", "name", 1)], 6: []}


def test_a_licence_text_is_found_where_its_end_is_missing_everywhere(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    docs = spark.createDataFrame([(1, grant), (2, f"x {grant}"), (3, "free of charge")], "doc_id long, text string")
    found = {r["doc_id"]: [(m["label"], m["first_word"]) for m in r["license_matches"]]
             for r in scan_licenses(docs, index_licenses(docs)).collect()}
    assert found == {1: [("mit", 0)], 2: [("mit", 1)], 3: []}


def test_toxicity_of_unseen_spellings(spark):
    # Invented insults stand in for toxic text.
    rng = random.Random(3)
    plain = ["river", "stone", "market", "garden", "winter", "letter", "silver", "window", "summer", "castle"]
    rows = [(k, " ".join([rng.choice(plain) for _ in range(30)] + ["grumblehead"] * 3 * (k % 2)), k % 2) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    asked = [(1, "river stone market grumbleheads grumbleheadd garden winter"), (2, "river stone market garden winter letter"), (3, None), (4, "")]
    found = {r["doc_id"]: r["toxicity"] for r in score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert found[1] > found[2] and all(0 <= x <= 1 for x in found.values())
    unlabelled = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").where("false"))
    assert score_toxicity(table, unlabelled).where(F.col("toxicity") >= 0.5).count() == 0


@pytest.mark.parametrize("texts", [["banana bandana", "ban", "", None, "äpfel " * 40], []])
def test_byte_chances_add_up_after_any_context(spark, texts):
    model = train_byte_model(count_bytes(spark.createDataFrame([(t,) for t in texts], "text string")))
    for context in (b"\xff\xff\xff\xff\xff", b"banan", b"xxban", b"zzzzz", "äpfe".encode()):
        codes = int.from_bytes(context, "big") * 256 + np.arange(256)
        assert np.isclose((10 ** model.log_chances(codes)).sum(), 1, atol=1e-6)
    if texts:
        after = model.log_chances(int.from_bytes(b"banan", "big") * 256 + np.arange(256))
        assert after.argmax() == ord("a")
