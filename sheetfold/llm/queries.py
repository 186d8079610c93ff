"""Ready-made queries: each takes a session and a folder of tables, and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm import alignment, decontamination, mixing, near_dedup, packing, passages, quality, secrets, token_counts, toxicity, url_filter, vector_dedup
from sheetfold.sources.tables import read_table


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by rule or by what its other addresses are."""
    return url_filter.judge_pages(read_table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, with counts of the known forms and a digest of their places."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = [f.kind for f in secrets.FORMS]
    counts = {f"n_{k}": F.size(F.array_remove(F.col("spans.kind"), k)) for k in kinds}
    counts = {name: (F.size("spans") - others).cast("long") for name, others in counts.items()}
    known = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(c.alias(name) for name, c in counts.items()),
        F.sha2(secrets.describe(known), 256).alias("base_sha256"),
        secrets.describe(F.col("spans")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, ordered by when it is first used."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    first = F.get("uses", F.lit(0))["time"]
    taken = mixed.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_time"))
    return taken.repartitionByRange(F.col("first_time").asc_nulls_last(), "doc_id").sortWithinPartitions(
        F.col("first_time").asc_nulls_last(), "doc_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap by 80% or more, and the one to keep of each."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), width=4, percent=80)


def _tokenizer_file(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which part of which training sequence of 4096 tokens each piece of a document fills, with a checksum of its ids."""
    tokenizer = _tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer, end_id=2, size=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, how usual the links are, and a digest of the groups."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs, byte_level = read_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json")
    return alignment.align_tokens(docs, byte_level, model, keep=digest).withColumnRenamed("groups", "groups_sha256")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the tokenizer in ``TOKENIZER_DIR``, and whether they exceed a context of 1024."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which test items, also with some wrong characters."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels; the held-out third tests the scores."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = model.score(docs) if model else docs.withColumn("toxicity", F.lit(0.0))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with cosines of 0.95 or more, how many links each has, and the one to keep of each group."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.95)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, learned from rules of thumb and not from labels."""
    return quality.score_quality(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes or more that occur earlier, and a digest of the rest."""
    kept = passages.remove_repeats(read_table(spark, folder, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
