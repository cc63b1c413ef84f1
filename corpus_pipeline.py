"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: drop poor texts, keep
one of each class of near-copies, redact personal identifiers, mix the sources
to their weights, and pack the result. All but the last return the columns of
``documents``.

    from corpus_pipeline import run
    run(spark, "hdfs:///corpus").write.parquet("hdfs:///packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.llm import curriculum, identifiers, near_copies, packing, quality_rules
from cohortrisk.llm.queries import documents, labels, mix_sizes, word_tokenizer
from cohortrisk.workspace import materialize


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; the model learns from the folder's labels."""
    model = quality_rules.fit_model(docs, labels(spark, folder))
    return docs.where(quality_rules.verdict("text", model)["kept"])


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-copies."""
    return near_copies.without_copies(docs)


def private_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their personal identifiers replaced."""
    return identifiers.redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as a 150 % mix by source weight uses them, in training order; some come twice, some not at all."""
    return curriculum.curriculum(docs, mix_sizes(curriculum.word_counts(docs)))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, placed in training sequences."""
    return packing.pack(docs, word_tokenizer(), end_id=2)


STAGES = [
    ("quality rules", good_texts),
    ("near-copies", distinct_texts),
    ("personal identifiers", private_texts),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's result is written to the shared folder and read back."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
