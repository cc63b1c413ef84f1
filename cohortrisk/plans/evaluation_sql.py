"""The stand-in-scorer metric and request-scoring queries restated in SQL (DuckDB dialect)."""

from __future__ import annotations

from cohortrisk.plans.records_sql import ENCODED

_P = (
    "(1 + 2*Cough_symptoms + 3*Fever + 2*Sore_throat + 2*Shortness_of_breath"
    " + 3*Headache + Age_60_above + 5*Known_contact) / 25.0"
)

SCORED = f"""{ENCODED}, scored AS (
  SELECT *, CAST({_P} AS DOUBLE) AS p_positive,
         CASE WHEN CAST({_P} AS DOUBLE) > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM encoded
)"""

ACCURACY = f"""
WITH {SCORED}
SELECT count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM scored
"""

LOG_LOSS = f"""
WITH {SCORED}, clipped AS (
  SELECT *, least(1 - 1e-7, greatest(1e-7, p_positive)) AS q FROM scored
)
SELECT count(*) AS rows,
       avg(-(label * ln(q) + (1 - label) * ln(1 - q))) AS loss,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM clipped
"""

CONFUSION_COUNTS = f"WITH {SCORED} SELECT label, prediction, count(*) AS rows FROM scored GROUP BY label, prediction"

CLASS_REPORT = f"""
WITH {SCORED}, classes AS (SELECT * FROM (VALUES (0), (1)) v(c)),
counts AS (
  SELECT c,
    (SELECT count(*) FROM scored WHERE prediction = c AND label = c) AS tp,
    (SELECT count(*) FROM scored WHERE prediction = c) AS pp,
    (SELECT count(*) FROM scored WHERE label = c) AS sup
  FROM classes
), pr AS (
  SELECT c, CASE WHEN pp = 0 THEN NULL ELSE tp / pp END AS precision,
         CASE WHEN sup = 0 THEN NULL ELSE tp / sup END AS recall, sup FROM counts
)
SELECT CAST(c AS INTEGER) AS label, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CAST(sup AS BIGINT) AS support
FROM pr
"""

RISK_BANDS = f"""
WITH {SCORED}
SELECT record_id, received_at, p_positive,
       CASE WHEN p_positive > 0.5 THEN 'High' ELSE 'Low' END AS forest_band,
       CASE WHEN p_positive >= 0.5 THEN 'High' ELSE 'Low' END AS network_band,
       printf('%.1f', 100 * p_positive) AS confidence
FROM scored
"""

_REQUEST_CODES = """
    CASE WHEN cough THEN 1 ELSE 0 END AS Cough_symptoms,
    CASE WHEN fever THEN 1 ELSE 0 END AS Fever,
    CASE WHEN sore_throat THEN 1 ELSE 0 END AS Sore_throat,
    CASE WHEN shortness_of_breath THEN 1 ELSE 0 END AS Shortness_of_breath,
    CASE WHEN headache THEN 1 ELSE 0 END AS Headache,
    CASE WHEN age_60 THEN 1 ELSE 0 END AS Age_60_above,
    CASE WHEN sex = 'Male' THEN 1 ELSE 0 END AS Sex,
    CASE WHEN contact = 'Contact with confirmed' THEN 2 WHEN contact = 'Abroad' THEN 1 ELSE 0 END AS Known_contact"""

_SUBMITTED = "CAST(submitted_at AS TIMESTAMP) AS submitted_at"

ENCODE_REQUESTS = f"SELECT request_id, {_SUBMITTED},{_REQUEST_CODES}\nFROM symptom_requests"

SCORE_REQUESTS = f"""
WITH coded AS (SELECT request_id, {_SUBMITTED},{_REQUEST_CODES} FROM symptom_requests),
scored AS (SELECT *, CAST({_P} AS DOUBLE) AS p_positive FROM coded)
SELECT request_id, submitted_at,
       CASE WHEN p_positive > 0.5 THEN 1 ELSE 0 END AS prediction,
       p_positive,
       CASE WHEN p_positive > 0.5 THEN 'High' ELSE 'Low' END AS risk_band,
       CASE WHEN p_positive > 0.5 THEN 'High Likelihood (' ELSE 'Low Likelihood (' END
         || printf('%.1f', 100 * p_positive) || '%)' AS message
FROM scored
"""
