"""Extract the main text of web pages by classifying their text blocks with a decision tree.

The tree is trained on a small labelled table. Each page is split into blocks, classified and
reassembled within its own row, so the crawl is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, rand

from tutorprep.llm.html_blocks import FEATURES, extract_text_blocks
from tutorprep.llm.html_layouts import generate_layout_blocks
from tutorprep.llm.words import make_text_udf
from tutorprep.sources.tables import create_small_df

_TRAINING_COLUMNS = [*FEATURES, "is_main"]
_TRAINING_SCHEMA = ", ".join(f"{name} double" for name in _TRAINING_COLUMNS)


class TreeNode(NamedTuple):
    """A decision tree split. Each child is another node or a boolean leaf (True for main text)."""

    feature: int
    threshold: float
    low: TreeNode | bool
    high: TreeNode | bool


def is_main_text(tree: TreeNode | bool, features: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _grow_tree(samples: np.ndarray, depth: int, min_leaf: int) -> TreeNode | bool:
    """Split recursively to minimize Gini impurity. The last column of ``samples`` is the label."""
    n_samples = len(samples)
    n_main = samples[:, -1].sum()
    min_impurity = n_main * (n_samples - n_main) / max(n_samples, 1) - 1e-9
    best_split = None
    for feature in range(len(FEATURES) if depth and min_impurity > 0 else 0):
        values, labels = samples[np.argsort(samples[:, feature])][:, [feature, -1]].T
        n_low = np.flatnonzero(np.diff(values)) + 1
        n_low = n_low[(n_low >= min_leaf) & (n_low <= n_samples - min_leaf)]
        low = np.cumsum(labels)[n_low - 1]
        high, n_high = n_main - low, n_samples - n_low
        impurity = low * (n_low - low) / n_low + high * (n_high - high) / n_high
        if len(impurity) and impurity.min() < min_impurity:
            split_index = n_low[impurity.argmin()]
            min_impurity = impurity.min()
            best_split = (
                feature,
                float(values[split_index - 1] + values[split_index]) / 2,
            )
    if best_split is None:
        return bool(2 * n_main > n_samples)
    is_low = samples[:, best_split[0]] <= best_split[1]
    low, high = (
        _grow_tree(samples[mask], depth - 1, min_leaf) for mask in (is_low, ~is_low)
    )
    return low if low == high else TreeNode(*best_split, low, high)


def train_tree(
    blocks: DataFrame, max_depth: int = 9, min_leaf: int = 10, max_rows: int = 200_000
) -> TreeNode | bool:
    """Train a decision tree on the ``FEATURES`` and ``is_main`` columns, dropping rows with nulls.

    Larger inputs are randomly sampled down to ``max_rows``. An empty input produces a tree that
    classifies nothing as main text.
    """
    training_df = blocks.select(
        *(col(name).cast("double") for name in _TRAINING_COLUMNS)
    ).dropna()
    sample = training_df.orderBy(rand(0)).limit(max_rows).toArrow()
    return _grow_tree(
        np.column_stack([column.to_numpy() for column in sample]), max_depth, min_leaf
    )


def build_default_training_blocks(spark: SparkSession) -> DataFrame:
    """Return labelled training blocks generated from common page layouts."""
    return create_small_df(spark, generate_layout_blocks(), _TRAINING_SCHEMA)


def label_blocks(pages: DataFrame) -> DataFrame:
    """Build labelled training blocks from ``html`` and its ``main_text`` (one line per block)."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, main_text in zip(batch["html"], batch["main_text"]):
                main_lines = set((main_text.as_py() or "").split("\n"))
                rows = [
                    (*features, text in main_lines)
                    for text, features in extract_text_blocks(html.as_py())
                ]
                columns = np.array(rows, float).reshape(-1, len(_TRAINING_COLUMNS)).T
                yield pa.record_batch(list(columns), _TRAINING_COLUMNS)

    return pages.select("html", "main_text").mapInArrow(label_batches, _TRAINING_SCHEMA)


def extract_main_text(pages: DataFrame, tree: TreeNode | bool) -> DataFrame:
    """Add or replace ``text`` with the blocks of ``html`` classified as main text, one per line.

    Character references are decoded and whitespace within a block is collapsed. Rows are processed
    independently. The text is empty if the HTML is null or has no main text. Malformed markup is
    parsed on a best-effort basis; an unclosed script or comment consumes the rest of the page.
    """

    def extract_page(html: str | None) -> str:
        return "\n".join(
            text
            for text, features in extract_text_blocks(html)
            if is_main_text(tree, features)
        )

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(map(extract_page, htmls.to_pylist()), pa.string())

    return pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(make_valid_utf8("html"))
    )
