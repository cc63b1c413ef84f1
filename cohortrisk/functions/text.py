"""Formatting of probabilities into percentages and answer messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrisk.spec import AnswerText


def percent_text(p: str | Column, decimals: int = 1) -> Column:
    """100 * p as text with a fixed number of decimals, like ``'48.0'``."""
    p = F.col(p) if isinstance(p, str) else p
    return F.format_string(f"%.{decimals}f", p * F.lit(100.0))


def answer_message(is_high: Column, p: str | Column, text: AnswerText, decimals: int = 1) -> Column:
    """The high or low answer with the percentage of P(positive) filled in.

    The percentage is always P(positive), also in the low answer.
    """
    pct = percent_text(p, decimals)

    def fill(template: str) -> Column:
        head, _, tail = template.partition("{pct}")
        return F.concat(F.lit(head), pct, F.lit(tail))

    return F.when(is_high, fill(text.high)).otherwise(fill(text.low))


def band(is_high: Column) -> Column:
    """'High' or 'Low' risk band."""
    return F.when(is_high, F.lit("High")).otherwise(F.lit("Low"))
