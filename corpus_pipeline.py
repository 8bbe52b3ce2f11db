"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``: the session, what the stage before
it kept, and the folder of landed tables. All but the last return rows of
``documents`` with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse.llm.decontamination import drop_leaks
from classpulse.llm.language import drop_unknown_language, fit_languages, labelled_languages
from classpulse.llm.near_duplicates import drop_near_duplicates
from classpulse.llm.packing import pack_documents
from classpulse.llm.shared import stored
from classpulse.llm.toxicity import drop_toxic, fit_toxicity, labelled_texts
from classpulse.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or far from every known language."""
    return drop_unknown_language(docs, fit_languages(labelled_languages(docs)))


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones finds toxic."""
    return drop_toxic(docs, fit_toxicity(labelled_texts(docs, read_table(spark, root, "labels"))))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the token ids of all documents in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
