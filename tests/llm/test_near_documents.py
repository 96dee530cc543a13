"""Which documents are brought together before their shingles are compared, on invented sets and texts."""

import numpy as np
import pytest

from wattline.llm.near_documents import keep_one_of_each_group, near_documents
from wattline.llm.rare_shingles import rarest_shared
from wattline.session import stage


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_texts_share_a_key_and_those_with_a_common_passage_do_not(spark, percent):
    rng = np.random.default_rng(percent)
    fresh = lambda n: [f"w{k}" for k in rng.integers(0, 1 << 62, n)]
    common, rows, sizes = fresh(20), [], [*range(1, 60), *range(60, 900, 29)] * 3
    for k, size in enumerate(sizes):
        quoted = common[:size // 5]
        one = fresh(size - len(quoted))
        # As different as similar texts of this size can be: some words only in one, some only in the other.
        lost = int(rng.integers(0, size * (100 - percent) // 100 + 1))
        lost = min(lost, len(one) - 1)
        gained = (size - lost) * 100 // percent - size
        rows += [(k, " ".join(one + quoted)), (k + len(sizes), " ".join(quoted + one[lost:] + fresh(max(gained, 0))))]
    texts = spark.createDataFrame(rows, "id long, text string").repartition(5)
    holders = {}
    for row in rarest_shared(stage(texts), 10, 1, percent).collect():
        for key in np.frombuffer(row["keys"], np.uint64).tolist():
            holders.setdefault(key, set()).add(row["id"] % len(sizes))
    assert all(len(h) == 1 for h in holders.values())
    # Equal texts may be left to the one with the smaller id.
    texts = dict(rows)
    different = {k for k in range(len(sizes)) if set(texts[k].split()) != set(texts[k + len(sizes)].split())}
    assert different <= {k for h in holders.values() for k in h}


def test_groups_equal_all_pairs_at_any_similarity(spark):
    rng = np.random.default_rng(3)
    base = [[f"w{k}" for k in rng.integers(0, 400, 60)] for _ in range(12)]
    rows = [(k, " ".join(w if rng.random() > k % 7 / 60 else "x" + w for w in base[k % 12])) for k in range(150)]
    rows += [(3, rows[40][1]), (200, None), (201, ""), (202, "one"), (203, "ONE"), (None, rows[0][1]), (204, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for size, percent in ((3, 90), (5, 80), (2, 45)):
        sets, group = [], {k: k for k, _ in rows if k is not None}
        for key, text in rows:
            words = (text or "").lower().split()
            sets.append((key, {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}))
        links = [(a, b) for i, (a, s) in enumerate(sets) for b, t in sets[:i]
                 if None not in (a, b) and s and t and 100 * len(s & t) >= percent * len(s | t)]
        for _ in group:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        found = near_documents(stage(docs), size=size, percent=percent).where("doc_id is not null").collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == group
        assert len(found) == len(rows) - 1


def test_another_text_under_the_key_of_a_copy_stays(spark):
    words = [f"w{k}" for k in range(90)]
    rows = [(1, " ".join(words)), (2, " ".join(words[1:])), (2, "an unrelated text of its own"), (None, " ".join(words[::-1])), (2, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, keep_one_of_each_group(docs, size=5, percent=80).collect())) == sorted(
        map(str, spark.createDataFrame([rows[0], rows[2], rows[3], rows[4]], docs.schema).collect()))
    with pytest.raises(ValueError):
        near_documents(docs, percent=0)
