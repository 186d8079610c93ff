"""Preparing a corpus for training, stage by stage: each works on all documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm import decontamination, mixing, near_dedup, secrets, toxicity
from sheetfold.llm.storage import stored
from sheetfold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not reject as toxic; all, without labels of both kinds."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"), F.lit(True))
    return model.accept(docs) if model else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item of a benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often and in the order in which training reads them."""
    return mixing.training_order(mixing.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to the shared folder and read back.

    Spark reads files in no fixed order, so the result is sorted by training time once more.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs.orderBy("time", "doc_id")
