"""Approximate reports that shuffle small, mergeable sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    trunc,
    xxhash64,
)

from tutorprep.operators.profiling import distinct_sketch
from tutorprep.operators.rows import filter_equal, drop_null_rows
from tutorprep.workspace import stage

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Hash buckets per potentially frequent answer; enough that few rare answers collide with one.
COUNTERS_PER_FREQUENT_ANSWER = 64


def estimate_duration_quantiles(
    attempts: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate step duration quantiles per problem and outcome.

    Each estimate is an observed value in its group, with relative rank error at most ``rank_error``.
    """
    estimates = percentile_approx(
        "step_duration", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        drop_null_rows(attempts, ["step_duration"])
        .groupBy("problem_name", "outcome")
        .agg(
            count("*").alias("n_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("step_duration").alias("max_duration"),
        )
    )


def estimate_active_students(attempts: DataFrame) -> DataFrame:
    """Count attempts and estimate distinct students and sessions per day, week and month.

    HyperLogLog sketches are built once per day, then merged for the weekly and monthly rollups.
    """
    daily_sketches = attempts.groupBy("event_date").agg(
        count("*").alias("n_attempts"),
        distinct_sketch(col("student_id")).alias("students"),
        distinct_sketch(col("session_id")).alias("sessions"),
    )
    event_date = col("event_date")
    period_starts = array(
        event_date, trunc(event_date, "week"), trunc(event_date, "month")
    )
    periods = map_from_arrays(lit(["day", "week", "month"]), period_starts)
    return (
        daily_sketches.select(
            "*", explode(periods).alias("period_kind", "period_start")
        )
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            hll_sketch_estimate(hll_union_agg("students")).alias("n_students"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("n_sessions"),
        )
    )


def find_frequent_errors(attempts: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find wrong answers that each account for at least ``1 / one_in`` of all wrong answers.

    The first pass counts answers in a fixed number of hash buckets to avoid shuffling text. A
    frequent answer must hash to a frequent bucket, and there are at most ``one_in`` such buckets.
    The second pass counts only the answers in those buckets, grouped by their full text.
    """
    error_keys = ["problem_name", "box", "input_text"]
    hash_bucket = pmod(
        xxhash64(*error_keys), lit(one_in * COUNTERS_PER_FREQUENT_ANSWER)
    )
    wrong_answers = drop_null_rows(filter_equal(attempts, "label", 0), error_keys)
    wrong_answers = stage(
        wrong_answers.select(*error_keys, hash_bucket.alias("counter")), "errors"
    )
    n_wrong = wrong_answers.count()
    is_frequent = col("count") * one_in >= n_wrong
    frequent_buckets = wrong_answers.groupBy("counter").count().filter(is_frequent)
    return (
        wrong_answers.join(broadcast(frequent_buckets), "counter", "left_semi")
        .groupBy(*error_keys)
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "n_estimate")
        .withColumn("n_wrong", lit(n_wrong).cast("bigint"))
    )
