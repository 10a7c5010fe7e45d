"""Compare step-to-skill mappings by fitting an additive factors model to each.

Based on Cen, Koedinger and Junker, "Learning Factors Analysis" (2006). The log odds of a correct
first attempt at a step are ``ability + ease + gain * ln(1 + earlier steps with the skill)``, with
an ability per student, an ease and a gain per skill, and a standard normal prior on all of them.

Steps are grouped by student once. Each iteration then solves for student abilities within each
partition and shuffles only a few sums per skill. All skill models are fitted in the same pass over
the data. A very long history is split across several rows, and that student's ability is broadcast
along with the skill coefficients.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    ln,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tutorprep.operators.joins import lookup
from tutorprep.operators.ordering import with_row_id
from tutorprep.operators.rows import split_by_value, union_all
from tutorprep.operators.scan import OrderedScan
from tutorprep.operators.splitting import split_by_group
from tutorprep.session import partitions_for
from tutorprep.sources.tables import create_small_df
from tutorprep.workspace import stage

MAX_STEP_SIZE = 1.5
OPTIMIZER_HISTORY_SIZE = 10
STEPS_PER_CHUNK = 25_000
MAX_STEPS_IN_MEMORY = 100_000

_STUDENT_KEYS = ["model_no", "student_id"]
_SKILL_KEYS = ["model_no", "skill"]
_COEFFICIENT_COLUMNS = ["ease", "gain"]
_TERM_SUM_COLUMNS = ("n_steps", "loss", "by_ease", "by_gain", "ee", "eg", "gg")
_STUDENT_SUM_COLUMNS = ("n_students", "abilities", "penalty")


def _aggregate_skill_runs(
    steps: DataFrame, skill_models: Sequence[str], steps_per_chunk: int
) -> DataFrame:
    """Reduce each run of a student's steps on one skill to the loss's sufficient statistics."""
    order_by = ["first_minute", "first_row_id"]
    skills = posexplode(array(*skill_models)).alias(*_SKILL_KEYS)
    scan = OrderedScan(
        steps.select("is_cv", "student_id", *order_by, "success", skills)
    )
    opportunities = scan.with_columns(
        {"turn": scan.over([*_STUDENT_KEYS, "skill"], order_by).running_count()}
    )
    chunk_id = floor(col("turn") / steps_per_chunk).alias("piece")
    runs = opportunities.groupBy("is_cv", *_STUDENT_KEYS, "skill", chunk_id).agg(
        F.min("turn").alias("first_turn"),
        count("*").alias("n_steps"),
        F.sum("success").alias("n_right"),
        F.sum(col("success") * ln("turn")).alias("right_practice"),
    )
    return stage(runs, "runs")


def _build_student_histories(
    steps: DataFrame, skill_models: Sequence[str], steps_per_chunk: int
) -> tuple[DataFrame, pd.DataFrame]:
    """Return the ``runs`` per student and model, and the terms whose coefficients span rows.

    A term is either a skill or, if ``last_turn`` is null, the ability of a student whose history
    is split across several rows.
    """
    runs = _aggregate_skill_runs(steps, skill_models, steps_per_chunk)
    part_counts = steps.groupBy("student_id").agg(
        ceil(count("*") / steps_per_chunk).alias("n_parts")
    )
    model_no = explode(lit(list(range(len(skill_models)))))
    skewed_students = part_counts.where("n_parts > 1").withColumn("model_no", model_no)
    skills = runs.groupBy(*_SKILL_KEYS).agg(
        expr("max(first_turn + n_steps - 1) AS last_turn")
    )
    terms = with_row_id(
        stage(union_all([skills, skewed_students]), "terms"),
        [*_SKILL_KEYS, "student_id"],
        "no",
    )

    skills = terms.where("n_parts IS NULL").selectExpr(*_SKILL_KEYS, "no AS skill_no")
    skewed_students = terms.where("n_parts > 1").selectExpr(
        *_STUDENT_KEYS, "n_parts", "no AS ability_no"
    )
    indexed_runs = lookup(
        lookup(runs, skills, _SKILL_KEYS, match_nulls=True),
        skewed_students,
        _STUDENT_KEYS,
    )
    run = struct("skill_no", "first_turn", "n_steps", "n_right", "right_practice")
    histories = (
        indexed_runs.withColumn("part", pmod(xxhash64("skill_no", "piece"), "n_parts"))
        .repartition(partitions_for(runs, runs.count()), *_STUDENT_KEYS, "part")
        .groupBy("is_cv", *_STUDENT_KEYS, "part", "ability_no")
        .agg(F.sum("n_steps").alias("n_steps"), collect_list(run).alias("runs"))
        .drop("student_id", "part")
        .fillna(-1, ["ability_no"])
    )
    terms_pdf = (
        terms.select("no", "model_no", "last_turn").toArrow().sort_by("no").to_pandas()
    )
    return stage(histories, "histories"), terms_pdf.assign(ease=0.0, gain=0.0)


def _evaluate_objective(
    histories: DataFrame, terms: pd.DataFrame, n_models: int, fit_abilities: bool = True
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Compute per-term and per-model sums in one pass, optimising abilities if requested."""
    n_terms = len(terms)
    sum_columns = [*_TERM_SUM_COLUMNS, *_STUDENT_SUM_COLUMNS]
    broadcast_coefs = histories.sparkSession.sparkContext.broadcast(
        terms[["ease", "gain"]].to_numpy().T
    )

    def accumulate_batch(rows: pa.RecordBatch, sums: np.ndarray) -> None:
        (ease, gain), runs = broadcast_coefs.value, rows["runs"]
        skill_idx, first_turn, run_lengths, run_correct, correct_practice = map(
            np.asarray, runs.flatten().flatten()
        )
        row_idx = np.repeat(np.arange(len(rows)), runs.value_lengths())
        run_offsets = np.cumsum(run_lengths) - run_lengths
        practice = np.log(
            np.arange(run_lengths.sum())
            + np.repeat(first_turn - run_offsets, run_lengths)
        )
        skill_logit = (
            np.repeat(ease[skill_idx], run_lengths)
            + np.repeat(gain[skill_idx], run_lengths) * practice
        )

        ability_no = np.asarray(rows["ability_no"])
        n_steps = np.asarray(rows["n_steps"])
        is_full_history = ability_no < 0
        row_offsets = np.cumsum(n_steps) - n_steps
        ability = np.where(is_full_history, 0.0, ease[ability_no])
        n_correct = np.bincount(row_idx, run_correct)
        failure_odds = np.exp(-skill_logit)
        step = 0.0
        max_step = MAX_STEP_SIZE
        while True:
            prob = 1 / (1 + failure_odds * np.repeat(np.exp(-ability), n_steps))
            variance = prob * (1 - prob)
            gradient = n_correct - np.add.reduceat(prob, row_offsets) - ability
            newton_step = (
                is_full_history
                * gradient
                / (np.add.reduceat(variance, row_offsets) + 1)
            )
            if not (fit_abilities and np.abs(newton_step).max() > 1e-7):
                break
            # Halve the step limit on each sign change so that Newton's method does not oscillate.
            max_step = np.where(newton_step * step < 0, max_step / 2, max_step)
            step = np.clip(newton_step, -max_step, max_step)
            ability += step

        def sum_per_run(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, run_offsets)

        loss = sum_per_run(np.logaddexp(0, skill_logit + np.repeat(ability, n_steps)))
        loss -= (
            run_correct * (ability[row_idx] + ease[skill_idx])
            + correct_practice * gain[skill_idx]
        )
        gradients = run_correct - sum_per_run(prob), correct_practice - sum_per_run(
            prob * practice
        )
        curvatures = (sum_per_run(variance * practice**power) for power in range(3))
        model_idx = n_terms + np.asarray(rows["model_no"])
        is_split = ~is_full_history[row_idx]
        for total, values in zip(
            sums, [run_lengths.astype(float), loss, *gradients, *curvatures]
        ):
            np.add.at(total, skill_idx, values)
            np.add.at(total, model_idx[row_idx], values)
            np.add.at(total, ability_no[row_idx[is_split]], values[is_split])
        for total, values in zip(
            sums[len(_TERM_SUM_COLUMNS) :], [1.0, ability, ability**2 / 2]
        ):
            np.add.at(total, model_idx, is_full_history * values)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(sum_columns), n_terms + n_models))
        for batch in batches:
            slice_ids = np.cumsum(batch["n_steps"]) // MAX_STEPS_IN_MEMORY
            for start, size in zip(
                *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
            ):
                accumulate_batch(batch.slice(start, size), sums)
        (observed_idx,) = sums[0].nonzero()
        yield pa.record_batch(
            [observed_idx, *sums[:, observed_idx]], names=["no", *sum_columns]
        )

    schema = ", ".join(["no bigint", *(f"{name} double" for name in sum_columns)])
    totals = (
        histories.mapInArrow(aggregate_partition, schema)
        .groupBy("no")
        .sum(*sum_columns)
        .toDF("no", *sum_columns)
    )
    totals_pdf = totals.toArrow().to_pandas().set_index("no")
    broadcast_coefs.destroy()
    totals_pdf = totals_pdf.reindex(range(n_terms + n_models), fill_value=0.0)
    return totals_pdf.iloc[:n_terms], totals_pdf.iloc[n_terms:].reset_index(drop=True)


def _slopes(terms: pd.DataFrame, sums: pd.DataFrame) -> np.ndarray:
    """Return the objective's negative gradient with respect to each term's ease and gain."""
    has_gain = terms.last_turn.notna()
    return np.array([sums.by_ease - terms.ease, has_gain * (sums.by_gain - terms.gain)])


class _LBFGSOptimizer:
    """L-BFGS optimizer for one skill model, preconditioned with each term's own curvature."""

    def __init__(self, tolerance: float):
        self.is_done = False
        self._tolerance = tolerance
        self._moves: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=OPTIMIZER_HISTORY_SIZE
        )
        self._best: np.ndarray | None = None
        self._slopes: np.ndarray | None = None
        self._objective = np.inf
        self._reach = MAX_STEP_SIZE

    def advance(
        self, terms: pd.DataFrame, sums: pd.DataFrame, model_stats: pd.Series
    ) -> np.ndarray:
        """Return the next eases and gains to evaluate, given the results for those in ``terms``."""
        trial = terms[_COEFFICIENT_COLUMNS].to_numpy().T
        neg_gradient = _slopes(terms, sums)
        max_practice = np.log(terms.last_turn.fillna(1).to_numpy())

        def step_norm(step: np.ndarray) -> float:
            return np.abs([step[0], step[0] + step[1] * max_practice]).max(
                initial=1e-12
            )

        if (
            self._best is not None
            and np.vdot(trial - self._best, self._slopes - neg_gradient) > 0
        ):
            self._moves.append((trial - self._best, self._slopes - neg_gradient))
        if model_stats.objective <= self._objective:
            self._best, self._slopes = trial, neg_gradient
            self._objective, self._reach = model_stats.objective, MAX_STEP_SIZE
        else:
            self._reach = step_norm(trial - self._best) / 2
        step = self._direction(
            terms.last_turn.notna().to_numpy(), sums, model_stats.n_students
        )
        self.is_done = (
            np.vdot(step, self._slopes) / 2 <= self._tolerance * model_stats.loss
        )
        return self._best + step * min(1.0, self._reach / step_norm(step))

    def _direction(
        self, is_skill: np.ndarray, sums: pd.DataFrame, n_students: int
    ) -> np.ndarray:
        neg_gradient, alphas = self._slopes, []
        for coef_delta, grad_delta in reversed(self._moves):
            alphas.append(
                np.vdot(coef_delta, neg_gradient) / np.vdot(coef_delta, grad_delta)
            )
            neg_gradient = neg_gradient - alphas[-1] * grad_delta
        ee, eg, gg = np.array([sums.ee + 1, is_skill * sums.eg, sums.gg + 1])
        step = np.array(
            [
                gg * neg_gradient[0] - eg * neg_gradient[1],
                ee * neg_gradient[1] - eg * neg_gradient[0],
            ]
        )
        step /= ee * gg - eg * eg
        # Shifting a constant from all abilities to all eases leaves the probabilities unchanged,
        # so only the prior contributes curvature in that direction.
        shift = (sums.n_steps.to_numpy() > 0) * np.where(is_skill, 1, -1)
        step[0] += (
            shift * (shift @ neg_gradient[0]) / max(shift @ shift + n_students, 1)
        )
        for (coef_delta, grad_delta), alpha in zip(self._moves, reversed(alphas)):
            step += coef_delta * (
                alpha - np.vdot(grad_delta, step) / np.vdot(coef_delta, grad_delta)
            )
        return step


def _fit_terms(
    histories: DataFrame,
    terms: pd.DataFrame,
    n_models: int,
    tolerance: float,
    max_iter: int,
) -> pd.DataFrame:
    """Fit ``terms`` in place; return each model's ``n_skills``, ``n_steps`` and ``objective``."""
    optimizers = {model_no: _LBFGSOptimizer(tolerance) for model_no in range(n_models)}
    for _ in range(max_iter):
        sums, model_stats = _evaluate_objective(histories, terms, n_models)
        squared_norms = np.bincount(
            terms.model_no, terms.ease**2 + terms.gain**2, n_models
        )
        model_stats = model_stats.assign(
            objective=model_stats.loss + model_stats.penalty + squared_norms / 2
        )
        if all(optimizer.is_done for optimizer in optimizers.values()):
            is_skill = (sums.n_steps > 0) & terms.last_turn.notna()
            return model_stats.assign(
                n_skills=np.bincount(terms.model_no, is_skill, n_models)
            )
        for model_no, optimizer in optimizers.items():
            if not optimizer.is_done:
                model_mask = terms.model_no == model_no
                trial = optimizer.advance(
                    terms[model_mask], sums[model_mask], model_stats.iloc[model_no]
                )
                terms.loc[model_mask, _COEFFICIENT_COLUMNS] = trial.T
    raise RuntimeError(f"The skill models did not converge in {max_iter} passes")


def compare_skill_models(
    steps: DataFrame,
    assignments: DataFrame,
    skill_models: Sequence[str],
    tolerance: float = 1e-6,
    max_iter: int = 500,
    steps_per_chunk: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Fit a model for each ``skill_models`` column on the cv split and evaluate it on dev.

    ``steps`` is the output of ``build_student_steps``. Returns one row per skill model with its
    skill and step counts in cv, the minimised ``objective`` (log loss plus half the sum of squared
    coefficients) and the mean ``dev_log_loss``. Null is treated as a separate skill. The fit stops
    when the expected improvement per iteration is at most ``tolerance`` times the loss.
    """
    cv_dev_steps = split_by_group(steps, "student_id", assignments).where(
        "split_name <> 'test'"
    )
    model_input = cv_dev_steps.select(
        (col("split_name") == "cv").alias("is_cv"),
        (col("first_action") == "CORRECT").cast("int").alias("success"),
        *("student_id", "first_minute", "first_row_id", *skill_models),
    )
    histories, terms = _build_student_histories(
        stage(model_input, "steps"), skill_models, steps_per_chunk
    )
    train_df, dev_df = split_by_value(histories, "is_cv", True)
    train_stats = _fit_terms(train_df, terms, len(skill_models), tolerance, max_iter)
    _, dev_stats = _evaluate_objective(
        dev_df, terms, len(skill_models), fit_abilities=False
    )
    dev_losses = (
        row.loss / row.n_steps if row.n_steps else None
        for row in dev_stats.itertuples()
    )
    counts = map(int, train_stats.n_skills), map(int, train_stats.n_steps)
    return create_small_df(
        steps.sparkSession,
        zip(skill_models, *counts, train_stats.objective, dev_losses),
        "skill_model string, n_skills bigint, n_steps bigint, "
        "objective double, dev_log_loss double",
    )
