"""One function per job on text and vectors, taking the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.byte_pairs import BytePairs, decode_tokens, encode_texts
from wattline.llm.decontaminate import find_benchmark_passages
from wattline.llm.languages import label_languages, train_languages
from wattline.llm.licenses import index_licenses, scan_licenses
from wattline.llm.mixing import mix_sources
from wattline.llm.near_documents import near_documents
from wattline.llm.near_vectors import near_vectors
from wattline.llm.passages import remove_repeated_passages
from wattline.llm.shards import shuffle_into_shards
from wattline.llm.text_model import score_texts
from wattline.llm.toxicity import score_toxicity, train_toxicity


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int):
    """Which of ``folds`` equal parts a row falls in, by its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = train_languages(docs.where(~F.col("held_out")))
    found = label_languages(docs, model, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    model = train_toxicity(docs.where(~F.col("held_out")), labels)
    scored = score_toxicity(docs, model, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and licence texts in every document."""
    docs = read_table(spark, folder, "documents")
    found = scan_licenses(docs, index_licenses(docs), keep=["doc_id"])
    names = F.filter("license_matches", lambda m: m["kind"] == "name")
    places = F.transform(names, lambda m: m["first_word"])
    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    best = F.array_max(F.transform("license_matches", lambda m: m["coverage"]))
    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), labels(names).alias("base_labels"),
                        labels(F.col("license_matches")).alias("labels"), F.coalesce(best, F.lit(0.0)).alias("score"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, in uniformly random order."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, 8, F.xxhash64("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in a mix of all sources whose weights lift the small ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    return mix_sources(docs, "source", F.col("size") + 1, F.xxhash64("doc_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten or more consecutive words of a benchmark text."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("benchmark_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("benchmark_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all embedding vectors, by cosine."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_documents(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under models learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 5) == 1)
    scored = score_texts(docs, docs.where(~F.col("held_out")), keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", F.col("word_score").alias("base_score"),
                         F.col("model_score").alias("score"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"), keep=["doc_id"])
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return cut.select("doc_id", (F.octet_length("kept_bytes") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and the text they decode to, by a vocabulary file (in ``TOKENIZER_DIR`` by default)."""
    pairs = BytePairs.from_file(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = decode_tokens(encode_texts(read_table(spark, folder, "documents"), pairs, keep=["doc_id"]), pairs)
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))
