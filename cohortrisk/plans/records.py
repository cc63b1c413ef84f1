"""Cleaning, encoding and summary queries over the record extracts.

Each query takes the session and the folder that holds the tables and
returns a DataFrame; nothing is collected. They are thin compositions of the
operators, so their plans are a Parquet scan with pushed filters, one
projection and, for summaries, one partial plus final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.operators import clean, correlation, summary
from cohortrisk.sources.tables import read_records, read_typed_records
from cohortrisk.spec import AGE, EXPOSURE, FEATURES, FLAGS, RECORD_CODES, SEX
from cohortrisk.workspace import run_folder

QUARANTINE_COLUMNS = ("record_id", "received_at", "source_file", "Corona")


def encoded_records(spark: SparkSession, folder: str, *, row_key: bool = False) -> DataFrame:
    """Encoded definite rows of test_records (with the row key columns if asked)."""
    records = read_records(spark, folder, row_key=row_key)
    keep = ("record_id", "received_at") + (("_row_file", "_row_index") if row_key else ())
    return clean.encode_records(records, keep=keep)


def filter_definite(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of test_records with outcome exactly positive or negative, unchanged."""
    return clean.definite(read_records(spark, folder))


def split_outcomes(records: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the encoded definite rows and the quarantined rest to two folders.

    Returns (clean_path, quarantine_path). Together the two folders hold
    every input row once.
    """
    clean_path, quarantine_path = f"{out_dir}/encoded", f"{out_dir}/quarantine"
    clean.encode_records(records).write.parquet(clean_path)
    clean.indefinite(records).select(*QUARANTINE_COLUMNS).write.parquet(quarantine_path)
    return clean_path, quarantine_path


def outcome_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a definite outcome, written apart from the clean records and read back."""
    _, quarantine_path = split_outcomes(read_records(spark, folder), run_folder(spark, "outcomes"))
    return spark.read.parquet(quarantine_path)


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """Definite records with the 0/1 label next to the raw outcome."""
    df = clean.with_label(clean.definite(read_records(spark, folder)))
    return df.select("record_id", "received_at", "Corona", "label")


def _encode_all_rows(spark: SparkSession, folder: str, features) -> DataFrame:
    enc = clean.feature_codes(RECORD_CODES, features)
    return read_records(spark, folder).select("record_id", "received_at", *[enc[f].alias(f) for f in features])


def encode_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The five symptom flags of every row as 0/1 codes."""
    return _encode_all_rows(spark, folder, FLAGS)


def encode_age(spark: SparkSession, folder: str) -> DataFrame:
    """The age-60-or-over answer of every row as a 0/1 code."""
    return _encode_all_rows(spark, folder, (AGE,))


def encode_sex(spark: SparkSession, folder: str) -> DataFrame:
    """The sex of every row as a 0/1 code (male 1)."""
    return _encode_all_rows(spark, folder, (SEX,))


def encode_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """The known-contact answer of every row as the fixed ordinal code 0/1/2."""
    return _encode_all_rows(spark, folder, (EXPOSURE,))


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Definite rows with label and all eight feature codes."""
    return encoded_records(spark, folder)


def encode_typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The typed-flag extract encoded with the same rules."""
    return clean.encode_records(read_typed_records(spark, folder))


def encode_all_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Both extracts encoded into one table, tagged with the extract name."""
    text = encoded_records(spark, folder).select(F.lit("test_records").alias("extract"), "*")
    typed = encode_typed_records(spark, folder).select(F.lit("typed_test_records").alias("extract"), "*")
    return text.unionByName(typed)


def drop_weak_features(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-feature record table: encoded definite rows without Sex."""
    return encoded_records(spark, folder).drop(SEX)


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded definite records with label 1, the cohort behind the symptom means."""
    return encoded_records(spark, folder).where(F.col("label") == 1)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each encoded definite row as an ordered array<double> of codes and its label."""
    return encoded_records(spark, folder).select("record_id", "received_at", clean.assemble_array(FEATURES), "label")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five encoded rows, for a quick look; which rows is not defined."""
    return encoded_records(spark, folder).limit(5)


def unrecognised_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values no encoder recognises, per column, with the rows carrying them."""
    return clean.unrecognised_tokens(read_records(spark, folder))


def pattern_positivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives and positivity per distinct pattern of the eight codes."""
    return summary.pattern_positivity(encoded_records(spark, folder))


def feature_outcome_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feature, code and label for all eight features in one table."""
    return summary.feature_outcome_crosstab(encoded_records(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of definite records."""
    return summary.row_count(filter_definite(spark, folder))


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Definite records per outcome value."""
    return summary.outcome_counts(filter_definite(spark, folder))


def flag_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """One row of symptom means among positive records."""
    return summary.flag_prevalence(encoded_records(spark, folder))


def counts_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Definite records by age-60-or-over code and outcome."""
    return summary.counts_by(encoded_records(spark, folder), AGE)


def counts_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Definite records by exposure code and outcome."""
    return summary.counts_by(encoded_records(spark, folder), EXPOSURE)


def clinical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis report: totals, outcomes, age and contact by outcome, symptom means."""
    return summary.clinical_summary(encoded_records(spark, folder))


def cohort_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The 60-or-over cohort against everyone else."""
    return summary.segment(encoded_records(spark, folder), F.col(AGE) == 1, "age_60_above")


def flag_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Definite records by each symptom flag, its code and the outcome."""
    return summary.flag_outcome_counts(encoded_records(spark, folder))


def top_flags(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The k symptoms most frequent among positives, ranked."""
    return summary.top_flags(encoded_records(spark, folder), k)


def risk_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Positivity per exposure level with difference and ratio to the 'other' level."""
    return summary.risk_by_level(encoded_records(spark, folder), EXPOSURE, baseline=0)


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of all pairs of the eight codes and the label."""
    return correlation.corr_matrix(encoded_records(spark, folder), codes=True)


def label_corr_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's correlation with the label, ranked by signed value."""
    return correlation.label_corr_ranking(encoded_records(spark, folder), codes=True)
