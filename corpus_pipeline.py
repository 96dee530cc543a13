"""From raw documents to shuffled training shards.

Each stage takes the documents that the one before it kept:

1. language: texts without a letter go, missing language labels are filled in.
2. near_copies: one document of each group of near-copies stays.
3. benchmark: documents that repeat a passage of a benchmark go.
4. mix: small sources are used more than once, so that all meet their weights.
5. shards: everything is shuffled into eight shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.decontaminate import find_benchmark_passages
from wattline.llm.languages import UNKNOWN, label_languages, train_languages
from wattline.llm.mixing import mix_sources
from wattline.llm.near_documents import keep_one_of_each_group
from wattline.llm.shards import shuffle_into_shards
from wattline.session import stage, with_size_check


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and label those that have no label, as far as other labels teach how."""
    labelled = label_languages(docs, train_languages(docs)).where(F.col("text").rlike(r"\p{L}"))
    return labelled.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each_group(docs, size=5, percent=80)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark text."""
    keys = {"__key": F.xxhash64("doc_id", "text"), "__text_key": F.xxhash64("text", "doc_id")}
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs.withColumns(keys), items, keep=list(keys))
    leaks = stage(found.where("n_hit > 0").select(*keys).distinct(), "leaks")
    return docs.withColumns(keys).join(with_size_check(leaks), list(keys), "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use documents of small sources again until every source has its weight in the whole."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return mix_sources(docs, "source", size, F.xxhash64("doc_id", "text")).select(*docs.columns)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into eight shards; a document used twice is shuffled as two."""
    return shuffle_into_shards(docs, 8, F.xxhash64("doc_id", F.monotonically_increasing_id()))


STAGES = [("language", language), ("near_copies", near_copies), ("benchmark", benchmark), ("mix", mix), ("shards", shards)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
