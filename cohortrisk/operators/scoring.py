"""Scoring of records and symptom-form requests, with risk bands and answers.

Requests are encoded with the form's rules (case-sensitive, untrimmed), run
through a scorer that adds ``p_positive`` and ``prediction``, and phrased as
the form's answer. All of it is projection only: a batch of requests and a
stream of requests go through the same plan, with no shuffle and no state.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.codes import checkbox_code, token_code
from cohortrisk.functions.text import answer_message, band, percent_text
from cohortrisk.spec import FORM_CODES, AnswerText, FormCodes

Scorer = Callable[[DataFrame], DataFrame]


def encode_requests(requests: DataFrame, form: FormCodes = FORM_CODES) -> DataFrame:
    """request_id, submitted_at and the record feature codes of each request."""
    cols = [F.col(form.key), F.col(form.time)]
    for src, feature in form.checkboxes.items():
        cols.append(checkbox_code(src, form.default).alias(feature))
    for src, (feature, mapping) in form.choices.items():
        cols.append(token_code(src, mapping, ignore_case=False, default=form.default).alias(feature))
    return requests.select(*cols)


def risk_bands(scored: DataFrame, p: str = "p_positive", threshold: float = 0.5) -> DataFrame:
    """Both banding rules side by side, plus the confidence text.

    forest_band is High iff p > threshold (the forest's predicted class, ties
    to Low); network_band is High iff p >= threshold. confidence is 100 * p
    with one decimal and is always P(positive).
    """
    return scored.withColumns(
        {
            "forest_band": band(F.col(p) > F.lit(threshold)),
            "network_band": band(F.col(p) >= F.lit(threshold)),
            "confidence": percent_text(p),
        }
    )


def phrase(scored: DataFrame, text: AnswerText, high_col: str = "prediction") -> DataFrame:
    """Add ``message``: the high answer when ``high_col`` is 1, else the low one."""
    return scored.withColumn("message", answer_message(F.col(high_col) == 1, "p_positive", text))


def score_requests(
    requests: DataFrame,
    scorer: Scorer,
    text: AnswerText,
    form: FormCodes = FORM_CODES,
    *,
    with_band: bool = False,
) -> DataFrame:
    """Encode, score and phrase requests: request_id, submitted_at, prediction, p_positive[, risk_band], message."""
    scored = phrase(scorer(encode_requests(requests, form)), text)
    cols = [form.key, form.time, "prediction", "p_positive"]
    if with_band:
        scored = scored.withColumn("risk_band", band(F.col("prediction") == 1))
        cols.append("risk_band")
    return scored.select(*cols, "message")
