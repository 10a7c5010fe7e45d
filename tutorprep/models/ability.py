"""Jointly fit student abilities and step difficulties (a Rasch model with a normal prior).

An attempt succeeds with probability ``1 / (1 + exp(difficulty - ability))``. There is one estimate
per student, so the estimates stay in a DataFrame and are never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    map_from_arrays,
    when,
)

from tutorprep.operators.columns import select_as
from tutorprep.operators.joins import lookup
from tutorprep.operators.rows import filter_equal, drop_null_rows
from tutorprep.workspace import stage

# Students and steps are updated simultaneously from the same residuals, so their Newton steps are
# damped. The fit switches to the smaller factor as soon as an iteration brings no improvement.
BOLD_SHARE, CAUTIOUS_SHARE = 0.8, 0.4
MAX_STEP_SIZE = 1.0


def _aggregate_by_entity(pair_counts: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute attempt counts and ``aggregates`` per student and per step in one aggregation."""
    entities = map_from_arrays(lit(["student", "step"]), array("student", "step"))
    return (
        pair_counts.select("*", explode(entities).alias("kind", "entity"))
        .groupBy("kind", "entity")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_attempts", "n_correct")),
            *aggregates,
        )
    )


def _evaluate_objective(pair_counts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return each entity's ``ease`` with the objective's ``slope`` and ``curvature`` at that value.

    ``ease`` is an ability or a negated difficulty, so students and steps share one update rule.
    """
    for kind in ("student", "step"):
        aliases = {"entity": kind, "ease": f"{kind}_ease"}
        pair_counts = lookup(
            pair_counts,
            select_as(filter_equal(estimates, "kind", kind), aliases),
            [kind],
        )
    student_ease = col("student_ease")
    step_ease = col("step_ease")
    prob = col("chance")
    ease = F.max(when(col("kind") == "student", student_ease).otherwise(step_ease))
    expected_correct = col("n_attempts") * prob
    return _aggregate_by_entity(
        pair_counts.withColumn("chance", 1 / (1 + exp(-student_ease - step_ease))),
        ease.alias("ease"),
        (F.sum(col("n_correct") - expected_correct) - ease).alias("slope"),
        (F.sum(expected_correct * (1 - prob)) + 1).alias("curvature"),
    )


def _initialize_estimates(pair_counts: DataFrame) -> DataFrame:
    """Initialize each entity to its smoothed log odds minus half of the global log odds.

    Students and steps both include the global log odds, which would otherwise be counted twice.
    """
    correct = col("n_correct")
    incorrect = col("n_attempts") - col("n_correct")
    global_log_odds = pair_counts.agg(
        ln((F.sum(correct) + 1) / (F.sum(incorrect) + 1))
    ).scalar()
    return _aggregate_by_entity(pair_counts).withColumn(
        "ease", ln((correct + 2) / (incorrect + 2)) - global_log_odds / 2
    )


def fit_ability_difficulty(
    attempts: DataFrame, tolerance: float = 0.004, max_iter: int = 500
) -> DataFrame:
    """Fit one ``estimate`` per student and per step, where a step is a (problem, box) pair.

    The estimates minimise the log loss plus half their sum of squares. The fit stops when no
    entity's absolute gradient exceeds ``tolerance * (n_attempts + 1)``.
    """
    step_key = concat_ws("#", "problem_name", "box")
    pair_counts = stage(
        drop_null_rows(attempts, ["problem_name"])
        .groupBy(col("student_id").alias("student"), step_key.alias("step"))
        .agg(count("*").alias("n_attempts"), F.sum("label").alias("n_correct")),
        "cells",
    )
    ease = col("ease")
    sign = when(col("kind") == "student", 1).otherwise(-1)
    newton_step = greatest(
        least(expr("slope / curvature"), lit(MAX_STEP_SIZE)), lit(-MAX_STEP_SIZE)
    )
    scaled_gradient = F.abs("slope") / (col("n_attempts") + 1)
    iteration_stats = F.max(scaled_gradient), avg(sign * ease), avg(sign * newton_step)

    estimates = stage(_initialize_estimates(pair_counts), "estimates")
    damping = BOLD_SHARE
    prev_max_gradient = float("inf")
    for _ in range(max_iter):
        evaluated = stage(_evaluate_objective(pair_counts, estimates), "estimates")
        max_gradient, mean_estimate, mean_step = evaluated.agg(*iteration_stats).first()
        if max_gradient is None or max_gradient <= tolerance:
            estimate = (sign * ease).alias("estimate")
            return evaluated.select(
                "kind", "entity", "n_attempts", "n_correct", estimate
            )
        if max_gradient >= prev_max_gradient:
            damping = CAUTIOUS_SHARE
        prev_max_gradient = max_gradient
        # Adding a constant to all abilities and difficulties leaves the probabilities unchanged,
        # so center the estimates directly on a mean of zero, which is optimal under the prior.
        shift = mean_estimate + damping * mean_step
        estimates = evaluated.withColumn(
            "ease", ease + damping * newton_step - sign * shift
        )
    raise RuntimeError(f"The estimates did not converge in {max_iter} passes")
