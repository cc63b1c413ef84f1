"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes a session and a folder that holds ``documents.parquet``
(and ``labels.parquet`` where a model is trained, ``benchmark.parquet`` where
its items are looked for).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import materialize, run_folder
from . import contamination, curriculum, identifiers, near_copies, packing, quality_rules, quality_score, source_divergence, token_files, toxicity

#: Weights of successive sources at the start and at the end of training: means 5, 2 and 1.
WEIGHT_CYCLE = ((2.5, 7.5), (2.0, 2.0), (1.5, 0.5))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a 150 % mix of all sources takes from each document, and when in training.

    Rich sources come at most twice. ``passes`` has the words and the training
    position, from 0 to 1, of each time a document is used; rows are in the order
    of their first use, those never used last.
    """
    first = F.get("passes", F.lit(0))["position"]
    return mix_sizes(curriculum.word_counts(documents(spark, folder))).drop("source").orderBy(first.asc_nulls_last(), "doc_id")


def mix_sizes(sizes: DataFrame) -> DataFrame:
    """Documents of known sizes mixed by the weights of :data:`WEIGHT_CYCLE`. The sizes are stored, as several steps read them."""
    sizes = materialize(sizes, "word-counts")
    sources = curriculum.source_targets(curriculum.cycled_weights(sizes, WEIGHT_CYCLE), share=1.5, max_repeats=2)
    return curriculum.mix(sizes, sources, seed=20, max_repeats=2)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to token files and list what they hold, as read back from them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, word_tokenizer(), end_id=1)
    return token_files.read_documents(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return packing.pack(documents(spark, folder), word_tokenizer(), end_id=2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of the quality rules for every document."""
    docs = documents(spark, folder)
    model = quality_rules.fit_model(docs, labels(spark, folder))
    return docs.select("doc_id", quality_rules.verdict("text", model).alias("found")).select("doc_id", "found.*")


def fold(folds: int) -> Column:
    """The fold of a document, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document; the machine learns no label of fold 2 of 4."""
    docs, held_out = documents(spark, folder), F.coalesce(fold(4) == 2, F.lit(False))
    model = quality_score.fit_model(docs, labels(spark, folder).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity for every document; the machine learns no label of fold 0 of 5."""
    docs, held_out = documents(spark, folder), F.coalesce(fold(5) == 0, F.lit(False))
    model = toxicity.fit_model(docs, labels(spark, folder).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return near_copies.classes(documents(spark, folder))


def identifier_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in every document: counts of the fixed forms, a digest of their places, and all spans."""
    found = identifiers.find(documents(spark, folder))

    def count(k: int) -> Column:
        # Spark gives a function of two parameters the element's position as well, so the kind can't be a default value.
        return F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(identifiers.KINDS)]
    return found.select("doc_id", *counts, F.sha2(identifiers.listed("base"), 256).alias("base_sha256"), identifiers.listed("spans").alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of the items' ids, sorted as text."""
    found = contamination.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source of a language differs from the others, and the terms it overuses most."""
    return source_divergence.divergence(documents(spark, folder))
