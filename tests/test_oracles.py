"""Each query with a SQL restatement gives the same rows as DuckDB running it.

Run on the small standard tables and on the odd copy, which adds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cohortrisk.plans import evaluation, evaluation_sql, records, records_sql, splits, splits_sql
from tests.conftest import duck_rows, spark_rows

CASES = {
    "filter_definite": (records.filter_definite, records_sql.FILTER_DEFINITE),
    "outcome_quarantine": (records.outcome_quarantine, records_sql.OUTCOME_QUARANTINE),
    "encode_label": (records.encode_label, records_sql.ENCODE_LABEL),
    "encode_flags": (records.encode_flags, records_sql.ENCODE_FLAGS),
    "encode_age": (records.encode_age, records_sql.ENCODE_AGE),
    "encode_sex": (records.encode_sex, records_sql.ENCODE_SEX),
    "encode_exposure": (records.encode_exposure, records_sql.ENCODE_EXPOSURE),
    "encode_records": (records.encode_records, records_sql.ENCODE_RECORDS),
    "encode_typed_records": (records.encode_typed_records, records_sql.ENCODE_TYPED_RECORDS),
    "encode_all_extracts": (records.encode_all_extracts, records_sql.ENCODE_ALL_EXTRACTS),
    "drop_weak_features": (records.drop_weak_features, records_sql.DROP_WEAK_FEATURES),
    "filter_positive": (records.filter_positive, records_sql.FILTER_POSITIVE),
    "assemble_features": (records.assemble_features, records_sql.ASSEMBLE_FEATURES),
    "unrecognised_tokens": (records.unrecognised_tokens, records_sql.UNRECOGNISED_TOKENS),
    "pattern_positivity": (records.pattern_positivity, records_sql.PATTERN_POSITIVITY),
    "feature_outcome_crosstab": (records.feature_outcome_crosstab, records_sql.FEATURE_OUTCOME_CROSSTAB),
    "row_count": (records.row_count, records_sql.ROW_COUNT),
    "outcome_counts": (records.outcome_counts, records_sql.OUTCOME_COUNTS),
    "flag_prevalence": (records.flag_prevalence, records_sql.FLAG_PREVALENCE),
    "counts_by_age": (records.counts_by_age, records_sql.COUNTS_BY_AGE),
    "counts_by_exposure": (records.counts_by_exposure, records_sql.COUNTS_BY_EXPOSURE),
    "clinical_summary": (records.clinical_summary, records_sql.CLINICAL_SUMMARY),
    "cohort_segment": (records.cohort_segment, records_sql.COHORT_SEGMENT),
    "flag_outcome_counts": (records.flag_outcome_counts, records_sql.FLAG_OUTCOME_COUNTS),
    "top_flags": (records.top_flags, records_sql.TOP_FLAGS),
    "risk_by_level": (records.risk_by_level, records_sql.RISK_BY_LEVEL),
    "corr_matrix": (records.corr_matrix, records_sql.CORR_MATRIX),
    "label_corr_ranking": (records.label_corr_ranking, records_sql.LABEL_CORR_RANKING),
    "accuracy": (evaluation.accuracy, evaluation_sql.ACCURACY),
    "log_loss": (evaluation.log_loss, evaluation_sql.LOG_LOSS),
    "class_report": (evaluation.class_report, evaluation_sql.CLASS_REPORT),
    "confusion_counts": (evaluation.confusion_counts, evaluation_sql.CONFUSION_COUNTS),
    "risk_bands": (evaluation.risk_bands, evaluation_sql.RISK_BANDS),
    "encode_requests": (evaluation.encode_requests, evaluation_sql.ENCODE_REQUESTS),
    "score_requests": (evaluation.score_requests, evaluation_sql.SCORE_REQUESTS),
    "split_sizes": (splits.split_sizes, splits_sql.SPLIT_SIZES),
    "class_weights": (splits.class_weights, splits_sql.CLASS_WEIGHTS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    query, sql = CASES[name]
    df = query(spark, folder)
    columns, expected = duck_rows(folder, sql)
    assert df.columns == columns
    assert spark_rows(df) == expected
