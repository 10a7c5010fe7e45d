"""Tests for PII detection. All names, addresses, numbers and keys are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from tutorprep.llm.label_model import fit_label_model
from tutorprep.llm.pii import find_pii, train_span_classifiers


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    products = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(p, 10)) for p in products) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

MASKING_CASES = {
    "😀 é write to jo.doe@mail.example.org now": "😀 é write to [EMAIL] now",
    "call +1 (415) 555-0132, or (415) 555-0199.": "call [PHONE], or [PHONE].",
    "card 4111 1111 1111 1111 from 10.0.0.7": "card [CARD] from [IP]",
    "+4111111111111111@10.0.0.7": "[EMAIL]",
    "Dear Maria Garcia, and Dr. Ilse Quastel": "Dear [NAME], and Dr. [NAME]",
    'token = "9f2c4e6a8b0d1f3a5c7e9b2d4f6a8c0e"': 'token = "[SECRET]"',
    "ssn 219-09-9999, jo [at] example [dot] org": "ssn [SSN], [EMAIL]",
    "she lives at 12 Elm Street today": "she lives at [ADDRESS] today",
}
PII_FREE_TEXTS = [
    "under the Apache License, Version 2.0. Smith Street, in 1999",
    "commit 9f2c4e6a8b0d1f3a5c7e9b2d4f6a8c0e and order 4111111111111112 and 1.2.3.456",
    "Quiet Morning passed",
]


def test_label_model_em_recovers_prior_and_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.65, 0.9])
    true_labels = np.where(rng.random((30_000, 1)) < 0.4, 1, -1)
    votes = np.where(rng.random((30_000, 4)) < accuracies, true_labels, -true_labels)
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    model = fit_label_model(patterns, counts, np.zeros(len(counts), bool))
    np.testing.assert_allclose(
        [model.share, *model.reliabilities], [0.4, *accuracies], atol=0.02
    )
