"""Shared classifier training utilities: bounded stratified sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import to_valid_text
from tillworks.storage.scratch import Store, materialise, workspace


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: the maximum `rows` and `text_bytes` per label.

    Sampling raises an error if there are more than `labels` distinct labels.
    """

    rows: int = 2_000
    text_bytes: int = 6 << 20
    labels: int = 250


def sample_by_label(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a random sample of whole texts, stratified by label and independent of partitioning.

    `labels` contains `doc_id` and `label`; rows with a null in either are ignored. Texts are
    deduplicated per label, and any single text over the byte limit is excluded. The result has the
    columns of `docs` plus `label`, `draw` (the sampling sort key) and `population` (the label's
    row count before sampling).
    """
    texts = docs.withColumn("text", to_valid_text()).withColumn(
        "draw", F.xxhash64("text")
    )
    sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
    with workspace(docs.sparkSession, "labels") as store:
        labelled = sizes.join(labels.select("doc_id", "label").dropna(), "doc_id")
        deduplicated = labelled.groupBy("label", "draw").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
            F.count("*").alias("n"),
        )
        sample = _take_bottom_k_sample(store(deduplicated), limits, store)
        sample = materialise(
            sample.select("doc_id", "draw", "label", "population"), "sample"
        )
    # Broadcast `sample` (at most `limits.rows * limits.labels` narrow rows) to avoid shuffling
    # the corpus.
    return texts.join(F.broadcast(sample), ["doc_id", "draw"]).dropDuplicates(
        ["label", "draw"]
    )


def _take_bottom_k_sample(
    df: DataFrame, limits: SampleLimits, store: Store
) -> DataFrame:
    is_eligible = F.col("size") <= limits.text_bytes
    aggregates = F.sum("n").alias("population"), F.count_if(is_eligible).alias(
        "eligible"
    )
    label_counts = store(df.groupBy("label").agg(*aggregates))
    if label_counts.count() > limits.labels:
        raise ValueError(f"there are more than {limits.labels} different labels")
    # Hashes are uniform, so this keeps about twice the target row count and avoids sorting all of
    # a label's rows in one task.
    below_threshold = F.col("draw") / 2.0**64 + 0.5 <= F.try_divide(
        F.lit(2 * limits.rows + 100), "eligible"
    )
    candidates = df.join(F.broadcast(label_counts), "label").filter(
        is_eligible & below_threshold
    )
    window = Window.partitionBy("label").orderBy("draw")
    running_totals = {
        "rows": F.count("*").over(window),
        "bytes": F.sum("size").over(window),
    }
    within_limits = (F.col("rows") <= limits.rows) & (
        F.col("bytes") <= limits.text_bytes
    )
    return candidates.withColumns(running_totals).filter(within_limits)


def filter_binary_labels(labels: DataFrame) -> DataFrame:
    """Cast `label` to an integer and keep the rows where it is 0 (false) or 1 (true)."""
    return labels.withColumn("label", F.col("label").try_cast("int")).filter(
        "label IN (0, 1)"
    )


class Adam:
    """Adam optimiser that updates named parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray]):
        self.parameters = parameters
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient * gradient - self.squares[name])
            self.parameters[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )


def sum_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter-add per-lookup gradients into the gradient of a table with `num_rows` rows."""
    columns = [np.bincount(row_indices, column, num_rows) for column in values.T]
    return np.stack(columns, axis=1).astype(values.dtype)
