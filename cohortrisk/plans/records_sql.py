"""The record queries restated in plain SQL (DuckDB dialect), for testing.

Each constant is named after the query it restates and reads the tables as
views under their own names. The SQL is written from the rules, not from
the Spark plans, so a test that compares the two checks the operators.
"""

from __future__ import annotations


def _flag(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'true' THEN 1 ELSE 0 END AS {c}"


_FLAGS = ["Cough_symptoms", "Fever", "Sore_throat", "Shortness_of_breath", "Headache"]
_AGE = "CASE WHEN lower(CAST(Age_60_above AS VARCHAR)) = 'yes' THEN 1 ELSE 0 END AS Age_60_above"
_SEX = "CASE WHEN lower(CAST(Sex AS VARCHAR)) = 'male' THEN 1 ELSE 0 END AS Sex"
_CONTACT = (
    "CASE WHEN lower(CAST(Known_contact AS VARCHAR)) = 'contact with confirmed' THEN 2 "
    "WHEN lower(CAST(Known_contact AS VARCHAR)) = 'abroad' THEN 1 ELSE 0 END AS Known_contact"
)
_CODES = ",\n    ".join([_flag(c) for c in _FLAGS] + [_AGE, _SEX, _CONTACT])
_DEFINITE = "Corona IN ('positive', 'negative')"
# Parquet timestamps are UTC instants; the queries return them as plain timestamps.
_RECEIVED = "CAST(received_at AS TIMESTAMP) AS received_at"
_ALL_COLUMNS = (
    "record_id, Test_date, Cough_symptoms, Fever, Sore_throat, Shortness_of_breath, Headache, Corona, "
    f"Age_60_above, Sex, Known_contact, lab_code, {_RECEIVED}, source_file, lab_note"
)
_LABEL = "CASE WHEN Corona = 'positive' THEN 1 ELSE 0 END AS label"


def _encoded(table: str) -> str:
    return f"""encoded AS (
  SELECT record_id, {_RECEIVED},
    {_CODES},
    Corona, {_LABEL}
  FROM {table} WHERE {_DEFINITE}
)"""


ENCODED = _encoded("test_records")
FEATURES = "Cough_symptoms, Fever, Sore_throat, Shortness_of_breath, Headache, Age_60_above, Sex, Known_contact"

FILTER_DEFINITE = f"SELECT {_ALL_COLUMNS} FROM test_records WHERE {_DEFINITE}"

OUTCOME_QUARANTINE = f"""
SELECT record_id, {_RECEIVED}, source_file, Corona FROM test_records
WHERE NOT coalesce({_DEFINITE}, false)
"""

ENCODE_LABEL = f"SELECT record_id, {_RECEIVED}, Corona, {_LABEL} FROM test_records WHERE {_DEFINITE}"

ENCODE_FLAGS = f"SELECT record_id, {_RECEIVED}, {', '.join(_flag(c) for c in _FLAGS)} FROM test_records"
ENCODE_AGE = f"SELECT record_id, {_RECEIVED}, {_AGE} FROM test_records"
ENCODE_SEX = f"SELECT record_id, {_RECEIVED}, {_SEX} FROM test_records"
ENCODE_EXPOSURE = f"SELECT record_id, {_RECEIVED}, {_CONTACT} FROM test_records"

ENCODE_RECORDS = f"WITH {ENCODED} SELECT * FROM encoded"

ENCODE_TYPED_RECORDS = f"WITH {_encoded('typed_test_records')} SELECT * FROM encoded"

ENCODE_ALL_EXTRACTS = f"""
WITH {ENCODED}, typed AS (
  SELECT record_id, {_RECEIVED},
    {_CODES},
    Corona, {_LABEL}
  FROM typed_test_records WHERE {_DEFINITE}
)
SELECT 'test_records' AS extract, * FROM encoded
UNION ALL
SELECT 'typed_test_records' AS extract, * FROM typed
"""

DROP_WEAK_FEATURES = f"""
WITH {ENCODED}
SELECT record_id, received_at, Cough_symptoms, Fever, Sore_throat, Shortness_of_breath, Headache,
       Age_60_above, Known_contact, Corona, label
FROM encoded
"""

FILTER_POSITIVE = f"WITH {ENCODED} SELECT * FROM encoded WHERE label = 1"

ASSEMBLE_FEATURES = f"""
WITH {ENCODED}
SELECT record_id, received_at,
  [CAST(Cough_symptoms AS DOUBLE), CAST(Fever AS DOUBLE), CAST(Sore_throat AS DOUBLE),
   CAST(Shortness_of_breath AS DOUBLE), CAST(Headache AS DOUBLE), CAST(Age_60_above AS DOUBLE),
   CAST(Sex AS DOUBLE), CAST(Known_contact AS DOUBLE)] AS features,
  label
FROM encoded
"""


def _bad(col: str, tokens: list[str]) -> str:
    listed = ", ".join(f"'{t}'" for t in tokens)
    return (
        f"SELECT '{col}' AS \"column\", CAST({col} AS VARCHAR) AS value FROM test_records "
        f"WHERE NOT coalesce(lower(CAST({col} AS VARCHAR)) IN ({listed}), false)"
    )


UNRECOGNISED_TOKENS = (
    "WITH bad AS (\n"
    + "\nUNION ALL\n".join(
        [_bad(c, ["true", "false"]) for c in _FLAGS]
        + [
            _bad("Age_60_above", ["yes", "no"]),
            _bad("Sex", ["male", "female"]),
            _bad("Known_contact", ["contact with confirmed", "abroad", "other"]),
            f"SELECT 'Corona' AS \"column\", Corona AS value FROM test_records WHERE NOT coalesce({_DEFINITE}, false)",
        ]
    )
    + "\n)\nSELECT \"column\", value, count(*) AS rows FROM bad GROUP BY \"column\", value"
)

PATTERN_POSITIVITY = f"""
WITH {ENCODED}
SELECT {FEATURES}, count(*) AS rows, CAST(sum(label) AS BIGINT) AS positives,
       CAST(sum(label) AS DOUBLE) / count(*) AS positivity
FROM encoded GROUP BY {FEATURES}
"""

_ALL = _FLAGS + ["Age_60_above", "Sex", "Known_contact"]

FEATURE_OUTCOME_CROSSTAB = (
    f"WITH {ENCODED}, long AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS feature, {c} AS level, label FROM encoded" for c in _ALL)
    + "\n)\nSELECT feature, level, label, count(*) AS rows FROM long GROUP BY feature, level, label"
)

ROW_COUNT = f"SELECT count(*) AS rows FROM test_records WHERE {_DEFINITE}"

OUTCOME_COUNTS = f"SELECT Corona, count(*) AS count FROM test_records WHERE {_DEFINITE} GROUP BY Corona"

FLAG_PREVALENCE = f"""
WITH {ENCODED}
SELECT {', '.join(f'avg({c}) AS Avg_{c}' for c in _FLAGS)}
FROM encoded WHERE label = 1
"""

COUNTS_BY_AGE = f"WITH {ENCODED} SELECT Age_60_above, Corona, count(*) AS count FROM encoded GROUP BY Age_60_above, Corona"

COUNTS_BY_EXPOSURE = f"WITH {ENCODED} SELECT Known_contact, Corona, count(*) AS count FROM encoded GROUP BY Known_contact, Corona"

CLINICAL_SUMMARY = (
    f"WITH {ENCODED}\n"
    "SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS feature, CAST(NULL AS INTEGER) AS level,\n"
    "       CAST(NULL AS VARCHAR) AS outcome, count(*) AS n, CAST(NULL AS DOUBLE) AS mean FROM encoded\n"
    "UNION ALL\n"
    "SELECT 'outcome', NULL, NULL, Corona, count(*), NULL FROM encoded GROUP BY Corona\n"
    "UNION ALL\n"
    "SELECT 'age', 'Age_60_above', Age_60_above, Corona, count(*), NULL FROM encoded GROUP BY Age_60_above, Corona\n"
    "UNION ALL\n"
    "SELECT 'contact', 'Known_contact', Known_contact, Corona, count(*), NULL FROM encoded GROUP BY Known_contact, Corona\n"
    + "".join(
        f"UNION ALL\nSELECT 'prevalence', '{c}', NULL, NULL, NULL, (SELECT avg({c}) FROM encoded WHERE label = 1)\n"
        for c in _FLAGS
    )
)

COHORT_SEGMENT = f"""
WITH {ENCODED}
SELECT CASE WHEN Age_60_above = 1 THEN 'age_60_above' ELSE 'rest' END AS cohort,
       count(*) AS rows, CAST(sum(label) AS BIGINT) AS positives,
       CAST(sum(label) AS DOUBLE) / count(*) AS positivity
FROM encoded GROUP BY 1
"""

FLAG_OUTCOME_COUNTS = (
    f"WITH {ENCODED}, long AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS flag, {c} AS value, Corona FROM encoded" for c in _FLAGS)
    + "\n)\nSELECT flag, value, Corona, count(*) AS count FROM long GROUP BY flag, value, Corona"
)

TOP_FLAGS = (
    f"WITH {ENCODED}, prev AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS flag, avg({c}) AS prevalence FROM encoded WHERE label = 1 HAVING count(*) > 0" for c in _FLAGS
    )
    + "\n), ranked AS (\n"
    "  SELECT CAST(row_number() OVER (ORDER BY prevalence DESC, flag ASC) AS INTEGER) AS rank, flag, prevalence FROM prev\n"
    ")\nSELECT rank, flag, prevalence FROM ranked WHERE rank <= 2"
)

RISK_BY_LEVEL = f"""
WITH {ENCODED}, levels AS (
  SELECT Known_contact, count(*) AS rows, CAST(sum(label) AS BIGINT) AS positives,
         CAST(sum(label) AS DOUBLE) / count(*) AS positivity
  FROM encoded GROUP BY Known_contact
), based AS (
  SELECT *, max(CASE WHEN Known_contact = 0 THEN positivity END) OVER () AS base FROM levels
)
SELECT Known_contact, rows, positives, positivity,
       positivity - base AS diff,
       CASE WHEN base = 0 THEN NULL ELSE positivity / base END AS ratio
FROM based
"""

_CORR_COLS = _ALL + ["label"]


def _corr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END"
    return (
        f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL "
        f"ELSE greatest(-1.0, least(1.0, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END"
    )


CORR_MATRIX = (
    f"WITH {ENCODED}\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST({_corr(a, b)} AS DOUBLE) AS corr FROM encoded"
        for a in _CORR_COLS
        for b in _CORR_COLS
    )
)

LABEL_CORR_RANKING = (
    f"WITH {ENCODED}, c AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS feature, CAST({_corr(a, 'label')} AS DOUBLE) AS corr FROM encoded" for a in _CORR_COLS
    )
    + "\n)\nSELECT feature, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, feature ASC) AS INTEGER) AS rank FROM c"
)
