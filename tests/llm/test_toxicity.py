"""Toxicity scores and how common toxic texts are."""

import pytest
from pyspark.sql import functions as F

from wattline.llm.toxicity import score_toxicity, train_toxicity


@pytest.mark.parametrize("per_class", [200, 4000])
def test_scores_follow_the_share_of_toxic_texts_whatever_the_sample(spark, per_class):
    # Every text is the same, so only the labels' shares can tell: one in eleven is toxic.
    rows = [(k, "river stone market garden winter letter", int(k % 11 == 0)) for k in range(2200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), per_class=per_class)
    assert score_toxicity(table, model).agg(F.avg("toxicity")).first()[0] == pytest.approx(1 / 11, abs=0.04)
