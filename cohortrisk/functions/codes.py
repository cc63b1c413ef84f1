"""Column expressions that turn raw answers into small integer codes.

All of them are plain Catalyst expressions (``CASE WHEN`` over string
comparisons), so they run inside whole-stage codegen, push no work to Python
and never shuffle.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_code(
    c: str | Column,
    codes: Mapping[str, int],
    *,
    ignore_case: bool = True,
    default: int = 0,
) -> Column:
    """Integer code of a whole raw value looked up in ``codes``.

    The raw value is cast to string first, so typed booleans read as
    ``true``/``false``. Nothing is trimmed or folded: ``' TRUE'`` matches no
    token. NULL and unknown values get ``default``.
    """
    text = _col(c).cast("string")
    probe = F.lower(text) if ignore_case else text
    expr = None
    for token, code in codes.items():
        if code == default:
            continue
        want = F.lit(token.lower() if ignore_case else token)
        expr = F.when(probe == want, F.lit(code)) if expr is None else expr.when(probe == want, F.lit(code))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")


def checkbox_code(c: str | Column, default: int = 0) -> Column:
    """1 for a true checkbox, ``default`` for false or NULL."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(default)).cast("int")


def is_recognised(c: str | Column, tokens: tuple[str, ...], *, ignore_case: bool = True) -> Column:
    """True when the whole raw value is one of ``tokens``; NULL counts as not recognised."""
    text = _col(c).cast("string")
    probe = F.lower(text) if ignore_case else text
    wanted = [t.lower() for t in tokens] if ignore_case else list(tokens)
    return F.coalesce(probe.isin(wanted), F.lit(False))


def is_definite(outcome: str, positive: str, negative: str) -> Column:
    """Outcome is exactly one of the two definite values (NULL is not definite)."""
    return F.coalesce(F.col(outcome).isin(positive, negative), F.lit(False))


def label_code(outcome: str, positive: str) -> Column:
    """1 for the positive outcome, 0 otherwise; meant for definite rows."""
    return F.when(F.col(outcome) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")
