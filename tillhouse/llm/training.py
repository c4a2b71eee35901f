"""Shared training utilities: bounded sampling of labelled texts, and an optimizer."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored
from tillhouse.llm.texts import Texts, utf8

MAX_EXAMPLES = 10_000
MAX_SAMPLE_BYTES = 32 << 20

Model = TypeVar("Model")


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts totalling at most ``max_bytes``.

    Each example has the full ``text`` and a 0 or 1 ``label``. Sampling uses a hash of ``doc_id``,
    so it is deterministic and does not shuffle the corpus. Null ids and other label values are
    skipped. Duplicate ids are reduced to one example with the maximum label and minimum text.
    """
    sort_key = F.xxhash64("doc_id").alias("turn")
    sampled_labels = (
        labels.filter(
            F.col(label_col).cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(sort_key)
        .limit(max_examples)
    )
    examples = stored(
        docs.select("doc_id", utf8().alias("text"))
        .filter(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(sort_key, "label")
        .agg(F.min("text").alias("text"))
    )
    running_bytes = F.sum(F.octet_length("text")).over(Window.orderBy("turn"))
    within_budget = examples.select("turn", running_bytes.alias("total")).filter(
        F.col("total") <= max_bytes
    )
    cutoff = within_budget.agg(F.max("turn")).scalar()
    return examples.filter(F.col("turn") <= cutoff)


def fit_in_task(
    sample: DataFrame, fit: Callable[[Texts, np.ndarray], Model], model_cls: type[Model]
) -> Model:
    """Fit a model to a ``labelled_sample`` on an executor, collecting only the model's fields."""

    def fit_table(examples: pa.Table) -> Model:
        examples = examples.sort_by("turn")
        return fit(Texts.of(examples["text"]), examples["label"].to_numpy())

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            model = fit_table(pa.Table.from_batches(batches))
            yield pa.record_batch({"fields": [pickle.dumps(vars(model))]})

    rows = sample.repartition(1).mapInArrow(fit_partition, "fields binary").collect()
    return (
        model_cls(**pickle.loads(rows[0].fields))
        if rows
        else fit_table(sample.toArrow())
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def views(flat: np.ndarray, shapes: Sequence[tuple[int, ...]]) -> list[np.ndarray]:
    """Split a flat vector into views of the given shapes that share its memory."""
    parts = np.split(flat, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, lr: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        lr = float(lr) * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= lr * self._mean / (np.sqrt(self._square) + 1e-9)
