"""Column conventions of the test-record workload.

Every operator in the library takes column names and token mappings as
arguments; this module holds the one set of names and tokens that the
coronavirus test-record extracts and the symptom-check form use, so that
presets, jobs and queries agree on them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping


# Outcome column of a test record and its two definite values (matched exactly,
# case and spaces included).
OUTCOME = "Corona"
POSITIVE = "positive"
NEGATIVE = "negative"
LABEL = "label"

# Symptom flags, in feature order; each is 1 when the whole value is 'true'
# ignoring case and 0 otherwise.
FLAGS = ("Cough_symptoms", "Fever", "Sore_throat", "Shortness_of_breath", "Headache")
AGE = "Age_60_above"
SEX = "Sex"
EXPOSURE = "Known_contact"

# Feature order of the eight-feature model input, and the seven-feature input
# of the network variant that leaves Sex out.
FEATURES = FLAGS + (AGE, SEX, EXPOSURE)
FEATURES_NO_SEX = FLAGS + (AGE, EXPOSURE)


@dataclass(frozen=True)
class RecordCodes:
    """How the raw record columns turn into integer codes.

    ``codes`` maps a feature column to {token: code}. Tokens are compared with
    the whole raw value (no trimming); ``ignore_case`` lowers the raw value
    first. Anything unmatched, NULL included, becomes ``default``.
    ``recognised`` lists, per column, every token the encoder knows, including
    the ones that map to the default code; it drives the validation profile.
    """

    codes: Mapping[str, Mapping[str, int]]
    recognised: Mapping[str, tuple[str, ...]]
    ignore_case: bool = True
    default: int = 0
    outcome: str = OUTCOME
    positive: str = POSITIVE
    negative: str = NEGATIVE
    label: str = LABEL

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.codes)


# Record encoding: flags true -> 1, age yes -> 1, sex male -> 1, and exposure
# 'contact with confirmed' -> 2, 'abroad' -> 1 (everything else 0).
RECORD_CODES = RecordCodes(
    codes={
        **{flag: {"true": 1} for flag in FLAGS},
        AGE: {"yes": 1},
        SEX: {"male": 1},
        EXPOSURE: {"contact with confirmed": 2, "abroad": 1},
    },
    recognised={
        **{flag: ("true", "false") for flag in FLAGS},
        AGE: ("yes", "no"),
        SEX: ("male", "female"),
        EXPOSURE: ("contact with confirmed", "abroad", "other"),
    },
)


@dataclass(frozen=True)
class FormCodes:
    """How a symptom-form request turns into the record feature codes.

    ``checkboxes`` maps a boolean request column to the feature it fills
    (true -> 1, false or NULL -> 0). ``choices`` maps a text request column to
    (feature, {exact value: code}); matching is case-sensitive and untrimmed.
    """

    checkboxes: Mapping[str, str]
    choices: Mapping[str, tuple[str, Mapping[str, int]]]
    default: int = 0
    key: str = "request_id"
    time: str = "submitted_at"

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.checkboxes.values()) + tuple(f for f, _ in self.choices.values())


# Form encoding: the six checkboxes, sex exactly 'Male' -> 1, and contact
# exactly 'Contact with confirmed' -> 2 or 'Abroad' -> 1.
FORM_CODES = FormCodes(
    checkboxes={
        "cough": "Cough_symptoms",
        "fever": "Fever",
        "sore_throat": "Sore_throat",
        "shortness_of_breath": "Shortness_of_breath",
        "headache": "Headache",
        "age_60": AGE,
    },
    choices={
        "sex": (SEX, {"Male": 1}),
        "contact": (EXPOSURE, {"Contact with confirmed": 2, "Abroad": 1}),
    },
)


@dataclass(frozen=True)
class AnswerText:
    """Wording of a scored answer; ``{pct}`` is 100 * P(positive), one decimal."""

    high: str
    low: str


# Answer wording of the forms that sit on top of each model.
FOREST_ANSWER = AnswerText(
    high="⚠️ High Likelihood of COVID-19 ({pct}% AI Confidence). Please consult a healthcare professional.",
    low="✅ Low Likelihood of COVID-19 ({pct}% AI Confidence). Continue monitoring your health.",
)
SHORT_ANSWER = AnswerText(high="High Likelihood ({pct}%)", low="Low Likelihood ({pct}%)")
BALANCED_FOREST_ANSWER = AnswerText(
    high="⚠️ High Likelihood of COVID-19 ({pct}% AI Confidence). Please consult a healthcare professional and self-isolate.",
    low="✅ Low Likelihood of COVID-19 ({pct}% AI Confidence). However, continue monitoring your symptoms.",
)
NETWORK_ANSWER = AnswerText(
    high="⚠️ High Likelihood of COVID-19 ({pct}% AI Confidence). Please isolate and test.",
    low="✅ Low Likelihood of COVID-19 ({pct}% AI Confidence). Continue to monitor your symptoms.",
)


@dataclass(frozen=True)
class LinearScorer:
    """A fixed linear risk score: p = (intercept + sum(weight * code)) / scale.

    It is not a trained model. It gives the metric, banding and scoring
    operators an input whose probabilities are known in closed form.
    """

    weights: Mapping[str, int] = field(default_factory=dict)
    intercept: int = 0
    scale: float = 1.0


# Stand-in scorer used to check the metric and scoring operators; its
# probabilities lie in 0.04..0.96, never equal 0.5, and are whole percents.
STAND_IN_SCORER = LinearScorer(
    weights={
        "Cough_symptoms": 2,
        "Fever": 3,
        "Sore_throat": 2,
        "Shortness_of_breath": 2,
        "Headache": 3,
        "Age_60_above": 1,
        "Known_contact": 5,
    },
    intercept=1,
    scale=25.0,
)
