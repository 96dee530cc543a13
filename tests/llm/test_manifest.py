"""Records lead to the root of their manifest, changed ones do not."""

from pyspark.sql import functions as F

from wattline.llm.manifest import build_manifest, fold_proof, record_digest


def test_only_untouched_records_lead_to_the_root(spark):
    rows = spark.range(700).select("id", F.expr("if(id % 3 = 0, 'a', if(id % 100 = 1, null, 'b'))").alias("leaf"), F.expr("id * id").alias("body"))
    fields = ["id", "body"]
    kept = rows.withColumn("later", record_digest("id", F.col("body") + F.expr("int(id % 5 = 0)")))
    found = build_manifest(kept, "id", "leaf", fields, keep=["id", "leaf", "later"]).withColumn("same", F.col("root") == fold_proof("later")).collect()
    assert len(found) == 700 and len({r["root"] for r in found}) == 1 and len({r["subroot"] for r in found}) == 3
    assert all(r["same"] == (r["id"] % 5 != 0) for r in found)


def test_a_lone_record_is_its_own_root(spark):
    (row,) = build_manifest(spark.createDataFrame([(None, None)], "id long, lang string"), "id", "lang", ["id", "lang"]).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
