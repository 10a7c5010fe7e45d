"""Detect and mask PII with weak supervision, using native Spark expressions.

Patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on each
(``pii_labelers``). The first pass counts the distinct feature combinations in the corpus. From these
counts, expectation-maximisation estimates the reliability of each labeling function
(``label_model``), and the resulting labels train a logistic classifier that also uses the span's
shape and the preceding word. The second pass applies that classifier row by row, so no text is ever
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    concat,
    exists,
    exp,
    from_json,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tutorprep.llm.label_model import LabelModel, fit_label_model, fit_logistic
from tutorprep.llm.pii_labelers import (
    PII_PATTERNS,
    LABELING_FUNCTIONS,
    PiiPattern,
    checks_format,
)
from tutorprep.llm.spans import bind, mask_spans, matches, max_preceding_end

# Feature hashing bucket counts. Together with the votes, they bound the distinct feature
# combinations per pattern at 96 * 16 * 32 for any corpus.
_SHAPE_SLOTS = 16
_WORD_SLOTS = 32


class SpanClassifier(NamedTuple):
    """The trained model for one PII pattern. Weights are ordered as bias, votes, shapes, words."""

    label_model: LabelModel
    weights: np.ndarray

    def probability(self, features: Column) -> Column:
        split_points = np.cumsum([1, len(LABELING_FUNCTIONS), _SHAPE_SLOTS])
        bias, vote_weights, shape_weights, word_weights = (
            from_json(lit(str(part.tolist())), "array<double>")
            for part in np.split(self.weights, split_points)
        )
        products = zip_with(
            features["votes"], vote_weights, lambda vote, weight: vote * weight
        )
        log_odds = aggregate(products, bias[0], lambda acc, x: acc + x)
        return 1 / (
            1
            + exp(
                -(
                    log_odds
                    + shape_weights[features["shape"]]
                    + word_weights[features["word"]]
                )
            )
        )


def _extract_match_features(pii_pattern: PiiPattern, match: Column) -> Column:
    """Build a match's classifier features: votes, hashed shape and hashed preceding word."""
    shape = regexp_replace(regexp_replace(match["value"], r"\p{L}+", "a"), "[0-9]", "0")
    previous_word = lower(regexp_extract(match["before"], r"(\p{L}++)\P{L}*+\z", 1))
    return struct(
        array(*(labeler(pii_pattern, match) for labeler in LABELING_FUNCTIONS)).alias(
            "votes"
        ),
        pmod(F.hash(shape), lit(_SHAPE_SLOTS)).alias("shape"),
        pmod(F.hash(previous_word), lit(_WORD_SLOTS)).alias("word"),
    )


def _transform_matches(text: Column, func: Callable[[int, Column], Column]) -> Column:
    """Apply ``func(pattern_index, match)`` to every match of every PII pattern."""
    prefilters = list(
        dict.fromkeys(tuple(pii_pattern.needs) for pii_pattern in PII_PATTERNS)
    )

    def apply_pattern(
        valid_text: Column, prefilter_hits: Column, pattern_index: int
    ) -> Column:
        pii_pattern = PII_PATTERNS[pattern_index]
        results = transform(
            matches(valid_text, pii_pattern.pattern),
            lambda match: func(pattern_index, match),
        )
        return when(
            prefilter_hits[prefilters.index(tuple(pii_pattern.needs))], results
        ).otherwise(array())

    def apply_all_patterns(valid_text: Column) -> Column:
        return bind(
            array(
                *(
                    reduce(or_, map(valid_text.contains, substrings))
                    for substrings in prefilters
                )
            ),
            lambda hits: concat(
                *(apply_pattern(valid_text, hits, i) for i in range(len(PII_PATTERNS)))
            ),
        )

    return bind(make_valid_utf8(text), apply_all_patterns)


def _fit_span_classifier(
    pii_pattern: PiiPattern, feature_counts: Sequence[Row]
) -> SpanClassifier:
    votes = np.array([row.votes for row in feature_counts], float).reshape(
        -1, len(LABELING_FUNCTIONS)
    )
    counts = np.array([row["count"] for row in feature_counts], float)
    unique_votes, inverse = np.unique(votes, axis=0, return_inverse=True)
    is_certain = pii_pattern.certain & (
        unique_votes[:, LABELING_FUNCTIONS.index(checks_format)] > 0
    )
    label_model = fit_label_model(
        unique_votes, np.bincount(inverse, counts), is_certain
    )
    posterior = np.where(is_certain, 1, label_model.posterior(unique_votes))[inverse]

    shapes = np.eye(_SHAPE_SLOTS)[[row.shape for row in feature_counts]]
    words = np.eye(_WORD_SLOTS)[[row.word for row in feature_counts]]
    features = np.column_stack([np.ones(len(feature_counts)), votes, shapes, words])
    initial_weights = np.pad(label_model.weights, (0, _SHAPE_SLOTS + _WORD_SLOTS))
    confidence = np.abs(2 * posterior - 1)
    weights = fit_logistic(
        features, posterior > 0.5, counts * confidence, initial_weights
    )
    return SpanClassifier(label_model, weights)


def train_span_classifiers(docs: DataFrame) -> list[SpanClassifier]:
    """Train one classifier per entry in ``PII_PATTERNS`` on all spans in ``text`` that got a vote.

    A pattern that is absent from the corpus (as all are for an empty table) weights all labeling
    functions equally.
    """

    def extract_features(pattern_index: int, match: Column) -> Column:
        return _extract_match_features(PII_PATTERNS[pattern_index], match).withField(
            "form", lit(pattern_index)
        )

    features = docs.select(inline(_transform_matches(col("text"), extract_features)))
    labeled = features.filter(exists("votes", lambda vote: vote != 0))
    feature_counts = sorted(labeled.groupBy(labeled.columns).count().collect())
    return [
        _fit_span_classifier(
            pii_pattern, [row for row in feature_counts if row.form == pattern_index]
        )
        for pattern_index, pii_pattern in enumerate(PII_PATTERNS)
    ]


def _detect_spans(classifiers: Sequence[SpanClassifier], threshold: float) -> Column:
    def score_match(pattern_index: int, match: Column) -> Column:
        pii_pattern = PII_PATTERNS[pattern_index]

        def build_span(features: Column) -> Column:
            is_certain = lit(pii_pattern.certain) & (
                features["votes"][LABELING_FUNCTIONS.index(checks_format)] > 0
            )
            has_positive_vote = array_contains(features["votes"], 1)
            probability = when(is_certain, 1.0).when(
                has_positive_vote, classifiers[pattern_index].probability(features)
            )
            return struct(
                (match["end"] - length(match["value"])).alias("start"),
                lit(pattern_index).alias("form"),
                match["end"].alias("end"),
                lit(pii_pattern.kind).alias("kind"),
                is_certain.alias("certain"),
                probability.alias("probability"),
                (match["end_byte"] - octet_length(match["value"])).alias("start_byte"),
                match["end_byte"].alias("end_byte"),
            )

        return bind(_extract_match_features(pii_pattern, match), build_span)

    def drop_nested_spans(spans: Column) -> Column:
        return bind(
            max_preceding_end(spans, "end"),
            lambda max_ends: F.filter(
                spans, lambda s, i: s["certain"] | (s["end"] > max_ends[i])
            ),
        )

    spans = _transform_matches(col("text"), score_match)
    return bind(
        sort_array(F.filter(spans, lambda s: s["probability"] >= threshold)),
        drop_nested_spans,
    )


def find_pii(
    docs: DataFrame, classifiers: Sequence[SpanClassifier], threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``spans``: the PII found in each full ``text``, sorted by start and pattern.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points and in bytes, and a
    ``probability``. Well-formed email and IP addresses, card numbers and international phone
    numbers are ``certain`` and always included. Any other span needs a positive vote and a
    probability of at least ``threshold``, and must not be nested in an earlier span. Rows are
    processed independently, and a null or empty text has no spans.
    """
    return docs.withColumn("spans", _detect_spans(classifiers, threshold))


def mask_pii(
    docs: DataFrame, classifiers: Sequence[SpanClassifier], threshold: float = 0.5
) -> DataFrame:
    """Replace PII spans in ``text`` with placeholders like ``[EMAIL]``, keeping all rows and nulls."""
    spans = _detect_spans(classifiers, threshold)
    text = make_valid_utf8("text")
    return docs.withColumn(
        "text", bind(spans, lambda detected: mask_spans(text, detected))
    )
