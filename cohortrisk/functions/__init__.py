"""Scalar column expressions: encoders, predicates and text formatting."""

from cohortrisk.functions.codes import (
    checkbox_code,
    is_definite,
    is_recognised,
    label_code,
    token_code,
)
from cohortrisk.functions.text import answer_message, band, percent_text

__all__ = [
    "answer_message",
    "band",
    "checkbox_code",
    "is_definite",
    "is_recognised",
    "label_code",
    "percent_text",
    "token_code",
]
