"""Bayesian knowledge tracing (Corbett and Anderson, 1995), fitted per skill.

A student initially knows a skill with probability ``p_known``, learns it after each attempt with
probability ``p_learn``, and never forgets it. They answer correctly with probability ``p_guess``
before learning the skill, and incorrectly with probability ``p_slip`` afterwards.

Without forgetting, the only latent variable of a sequence is the number of attempts made before
learning. The likelihood of each such case depends only on running counts, so an iteration is a
plain aggregation and even the longest sequence is distributed across tasks. Each iteration also
computes the exact Hessian (Louis, 1982), so damped Newton steps converge in few iterations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from tutorprep.operators.joins import lookup
from tutorprep.operators.rows import drop_null_rows, union_all
from tutorprep.operators.scan import OrderedScan
from tutorprep.session import shuffle_partitions
from tutorprep.sources.tables import create_small_df
from tutorprep.workspace import cached, stage

# SQL expressions for each parameter's (successes, trials) in a sequence of n attempts with c
# correct, given that the first t attempts, of which c_t were correct, came before learning.
_TRIAL_COUNT_EXPRS = {
    "known": ("int(t = 0)", "1"),
    "learn": ("int(t > 0 AND t < n)", "least(t, n - 1)"),
    "guess": ("c_t", "t"),
    "slip": ("(n - t) - (c - c_t)", "n - t"),
}
_PARAMETERS = tuple(_TRIAL_COUNT_EXPRS)
_PARAMETER_PAIRS = tuple(combinations_with_replacement(range(len(_PARAMETERS)), 2))

# Bounds on the log odds. The guess and slip probabilities are capped at 0.5.
_MIN_LOG_ODDS = np.full(4, -25.0)
_MAX_LOG_ODDS = np.array([25.0, 25.0, 0.0, 0.0])
_MAX_STEP = 2.0

MAX_CHUNK_ROWS = 25_000
SKILLS_PER_FIT = 100_000
_PATTERN_BITS = 62
_SEQUENCE_KEYS = ["kc_default", "student_id"]
_CHUNK_KEYS = [*_SEQUENCE_KEYS, "piece"]


def _build_learning_cases(attempts: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Build one row per sequence and value of ``t``, partitioned and sorted for every iteration.

    Long sequences are split into chunks. Identical short sequences are deduplicated, with their
    count stored in ``weight``.
    """
    order_by = ["event_minute", "row_id"]
    skill_attempts = drop_null_rows(attempts, _SEQUENCE_KEYS).select(
        *_SEQUENCE_KEYS, *order_by, "label"
    )
    scan = OrderedScan(stage(skill_attempts, "practice"))
    window = scan.over(_SEQUENCE_KEYS, order_by)
    running_counts = scan.with_columns(
        {"t": window.running_count(), "c_t": window.running_sum("label")}
    )
    running_counts = stage(running_counts.drop(*order_by), "practice")

    pattern = expr(
        f"bit_or(if(t <= {_PATTERN_BITS}, shiftleft(bigint(label), int(t)), 0))"
    )
    long_sequence_key = when(col("n") > _PATTERN_BITS, col("student_id")).alias(
        "if_long"
    )
    sequences = (
        running_counts.groupBy(*_SEQUENCE_KEYS)
        .agg(
            F.count("*").alias("n"), F.sum("label").alias("c"), pattern.alias("pattern")
        )
        .groupBy("kc_default", "n", "c", "pattern", long_sequence_key)
        .agg(F.min("student_id").alias("student_id"), F.count("*").alias("weight"))
    )
    known_at_start = sequences.withColumns({"t": lit(0), "c_t": lit(0)})
    cases = union_all(
        [known_at_start, lookup(running_counts, sequences, _SEQUENCE_KEYS, "inner")]
    )
    chunk_id = floor(col("t") / rows_per_chunk).alias("piece")
    # Set the partition count explicitly: Spark does not coalesce small partitions when caching.
    max_partitions = shuffle_partitions(attempts.sparkSession)
    return (
        cases.select(*_SEQUENCE_KEYS, chunk_id, "weight", "n", "c", "t", "c_t")
        .repartition(
            min(running_counts.count() // rows_per_chunk + 1, max_partitions),
            *_CHUNK_KEYS,
        )
        .sortWithinPartitions(*_CHUNK_KEYS)
    )


def _aggregate_cases(
    cases: DataFrame, keys: list[str], moments: dict[str, str]
) -> DataFrame:
    """Sum each group's likelihoods (log-sum-exp) and average ``moments`` weighted by likelihood."""
    max_log_likelihood = F.max("log_likelihood").over(Window.partitionBy(*keys))
    weighted_means = (
        f"sum(share * ({sql})) / sum(share) AS {name}" for name, sql in moments.items()
    )
    return (
        cases.withColumn("share", exp(col("log_likelihood") - max_log_likelihood))
        .groupBy(*keys, "weight")
        .agg(
            *map(
                expr,
                [
                    "max(log_likelihood) + ln(sum(share)) AS log_likelihood",
                    *weighted_means,
                ],
            )
        )
    )


def _evaluate_log_likelihood(
    cases: DataFrame, log_odds: dict[str, np.ndarray], is_chunked: bool
) -> list[Row]:
    """Compute each skill's log likelihood and its derivatives at the given log odds."""
    parameters = create_small_df(
        cases.sparkSession,
        [(skill, *_to_probabilities(values)) for skill, values in log_odds.items()],
        ", ".join(["kc_default string", *(f"p_{name} double" for name in _PARAMETERS)]),
    )
    terms, moments = [], {}
    for i, (name, (successes, trials)) in enumerate(_TRIAL_COUNT_EXPRS.items()):
        terms.append(
            f"({successes}) * ln(p_{name}) + ({trials} - ({successes})) * log1p(-p_{name})"
        )
        moments[f"score_{i}"] = f"({successes} - ({trials}) * p_{name})"
        moments[f"information_{i}"] = f"({trials}) * p_{name} * (1 - p_{name})"
    totals = [
        f"sum(weight * {name}) AS {name}" for name in ["log_likelihood", *moments]
    ]
    for a, b in _PARAMETER_PAIRS:
        moments[f"product_{a}{b}"] = (
            f"{moments[f'score_{a}']} * {moments[f'score_{b}']}"
        )
        totals.append(
            f"sum(weight * (product_{a}{b} - score_{a} * score_{b})) AS spread_{a}{b}"
        )

    # Safe to broadcast: the parameters cover one batch of skills, whose size is bounded.
    joined = cases.join(broadcast(parameters), "kc_default")
    joined = joined.withColumn("log_likelihood", expr(" + ".join(terms)))
    aggregated = _aggregate_cases(joined, _CHUNK_KEYS, moments)
    if is_chunked:
        aggregated = _aggregate_cases(
            aggregated, _SEQUENCE_KEYS, {name: name for name in moments}
        )
    return aggregated.groupBy("kc_default").agg(*map(expr, totals)).collect()


def _to_probabilities(log_odds: np.ndarray) -> list[float]:
    return (1 / (1 + np.exp(-log_odds))).tolist()


def _to_log_odds(probabilities: list[float]) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.clip(
            np.log(probabilities) - np.log1p(np.negative(probabilities)),
            _MIN_LOG_ODDS,
            _MAX_LOG_ODDS,
        )


@dataclass
class _SkillOptimizer:
    """Damped Newton optimizer for one skill. ``trial`` is the next point, or None if converged."""

    trial: np.ndarray | None
    best: np.ndarray | None = None
    at_best: Row | None = None
    damping: float = 0.3

    @classmethod
    def from_typical(cls, accuracy: float) -> _SkillOptimizer:
        """Initialize with half of the students knowing the skill and the rest learning steadily."""
        guess, slip = np.clip([0.6 * accuracy, 0.6 * (1 - accuracy)], 0.01, 0.45)
        return cls(_to_log_odds([0.5, 0.1, guess, slip]))

    @classmethod
    def from_constant(cls, accuracy: float) -> _SkillOptimizer:
        """Initialize near a constant success rate: no learning, and ``p_known`` close to 0 or 1."""
        return cls(
            _to_log_odds(
                [0.95 if accuracy > 0.5 else 0.05, 0.0, accuracy, 1 - accuracy]
            )
        )

    def advance(self, trial_stats: Row, tolerance: float) -> None:
        improved = (
            self.at_best is None
            or trial_stats.log_likelihood > self.at_best.log_likelihood
        )
        if improved:
            if self.at_best is not None:
                self.damping = max(self.damping / 8, 1e-4)
            self.best, self.at_best = self.trial, trial_stats
        curvatures, gradients, directions = self._principal_axes()
        if not improved:
            self.damping = 4 * max(self.damping, curvatures.min())

        step_sizes = gradients / np.maximum(curvatures, self.damping)
        expected_improvement = (gradients**2 / np.maximum(curvatures, 1e-3)).sum() / 2
        threshold = tolerance * max(abs(self.at_best.log_likelihood), 1.0)
        if expected_improvement < threshold or (
            not improved and gradients @ step_sizes < threshold
        ):
            self.trial = None
        else:
            step = np.clip(directions @ step_sizes, -_MAX_STEP, _MAX_STEP)
            self.trial = np.clip(self.best + step, _MIN_LOG_ODDS, _MAX_LOG_ODDS)

    def _principal_axes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the curvature, gradient and direction per Hessian eigenvector at the best point.

        The values are scaled so that a damping of 1 approximates an expectation-maximisation step.
        Parameters at an active bound are held fixed.
        """
        score = np.array([self.at_best[f"score_{i}"] for i in range(4)])
        information = np.array([self.at_best[f"information_{i}"] for i in range(4)])
        score_covariance = np.empty((4, 4))
        for a, b in _PARAMETER_PAIRS:
            score_covariance[a, b] = score_covariance[b, a] = self.at_best[
                f"spread_{a}{b}"
            ]
        is_at_bound = np.where(
            score < 0, self.best <= _MIN_LOG_ODDS, self.best >= _MAX_LOG_ODDS
        )
        scale = np.where(is_at_bound, 0.0, 1 / np.sqrt(information + 1e-12))
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.eye(4) - score_covariance * np.outer(scale, scale)
        )
        return (
            np.abs(eigenvalues),
            eigenvectors.T @ (scale * score),
            scale[:, None] * eigenvectors,
        )


def _constant_log_likelihood(skill: Row) -> float:
    outcome_rates = skill.accuracy, 1 - skill.accuracy
    return skill.n_attempts * sum(
        rate * math.log(rate) for rate in outcome_rates if rate > 0
    )


def _fit_skills(
    cases: DataFrame, skills: list[Row], tolerance: float, max_iter: int
) -> DataFrame:
    optimizers = {
        skill.kc_default: _SkillOptimizer.from_typical(skill.accuracy)
        for skill in skills
    }
    is_chunked = any(skill.last_piece for skill in skills)

    def run_optimizers() -> None:
        for iteration in count():
            trials = {
                name: opt.trial
                for name, opt in optimizers.items()
                if opt.trial is not None
            }
            if not trials:
                return
            if iteration == max_iter:
                raise RuntimeError(
                    f"{len(trials)} skill(s) did not converge in {max_iter} passes"
                )
            for trial_stats in _evaluate_log_likelihood(cases, trials, is_chunked):
                optimizers[trial_stats.kc_default].advance(trial_stats, tolerance)

    run_optimizers()
    # A very long sequence on a hard skill can lead to a local maximum that is worse than the
    # constant-rate baseline. Restart those skills from near the baseline.
    for skill in skills:
        if optimizers[
            skill.kc_default
        ].at_best.log_likelihood < _constant_log_likelihood(skill):
            optimizers[skill.kc_default] = _SkillOptimizer.from_constant(skill.accuracy)
    run_optimizers()

    def build_result_row(skill: Row) -> tuple:
        optimizer = optimizers[skill.kc_default]
        skill_fields = skill.kc_default, skill.n_students, skill.n_attempts
        return (
            *skill_fields,
            *_to_probabilities(optimizer.best),
            optimizer.at_best.log_likelihood,
        )

    return create_small_df(
        cases.sparkSession,
        map(build_result_row, skills),
        "kc_default string, n_students bigint, n_attempts bigint, p_known double, p_learn double, "
        "p_guess double, p_slip double, log_likelihood double",
    )


def fit_knowledge_tracing(
    attempts: DataFrame,
    tolerance: float = 1e-6,
    max_iter: int = 1000,
    rows_per_chunk: int = MAX_CHUNK_ROWS,
    skills_per_fit: int = SKILLS_PER_FIT,
) -> DataFrame:
    """Return each skill's four probabilities and log likelihood at a local likelihood maximum.

    Skills are fitted together in each pass over the data, and only their parameters are collected
    to the driver. If there are more than ``skills_per_fit`` skills, they are fitted in batches.
    Raises ``RuntimeError`` if a fit has not converged after ``max_iter`` iterations.
    """
    with cached(_build_learning_cases(attempts, rows_per_chunk)) as cases:
        weight = when(col("t") == 0, col("weight"))
        n_attempts = F.sum(weight * col("n"))
        skills = cases.groupBy("kc_default").agg(
            F.sum(weight).alias("n_students"),
            n_attempts.alias("n_attempts"),
            (F.sum(weight * col("c")) / n_attempts).alias("accuracy"),
            F.max("piece").alias("last_piece"),
        )
        n_batches = max(math.ceil(skills.count() / skills_per_fit), 1)
        batch_id = pmod(xxhash64("kc_default"), lit(n_batches))
        batches = (skills.filter(batch_id == i).collect() for i in range(n_batches))
        return union_all(
            stage(_fit_skills(cases, batch, tolerance, max_iter), "skills")
            for batch in batches
        )
