"""Score documents for quality: ridge regression on random Fourier features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.labelled import is_held_out, training_texts
from tremor.session import new_work_dir, ship_package

#: Classes of UTF-8 bytes whose shares describe a text.
BYTE_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:'\"-()", "!?",
                "|<>{}[]=/\\_", "#$%&*@~^+`"]
CLASS_OF_BYTE = np.full(256, len(BYTE_CLASSES))  # the last class: bytes of other letters
for _number, _members in enumerate(BYTE_CLASSES):
    CLASS_OF_BYTE[list(_members.encode())] = _number
STATISTICS = len(BYTE_CLASSES) + 1 + 9
#: Width of the Gaussian kernel in standard deviations of the statistics.
KERNEL_WIDTH = 4.0
SCORE_BINS = 1000


def statistics(text: str) -> list[float]:
    """What tells prose from tables, markup, shouting and repetition, whatever its language."""
    data = text.encode("utf-8", "replace")
    size = max(1, len(data))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.sqrt(np.bincount(CLASS_OF_BYTE, counts, len(BYTE_CLASSES) + 1) / size)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    distinct = len(set(words))
    follows = sum(map(bytes.__eq__, words, words[1:]))
    long_lines = [x for x in lines if len(x) > 20]
    marks = data.count(b"!! ") + data.count(b"| ") + data.count(b"... ")
    return [*shares, np.log1p(len(words)), np.log1p(len(data) / n), distinct / n, distinct / n**0.7, np.sqrt(follows / n),
            np.log1p(size / len(lines)), 1 - len(set(long_lines)) / max(1, len(long_lines)), np.sqrt(marks / n),
            np.log1p(max(map(len, words), default=0))]


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray  # raw scores where a new calibrated value starts
    values: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features, whose products approximate a Gaussian kernel, and a constant."""
        z = np.clip((x - self.mean) / self.spread, -6, 6)
        f = np.sqrt(2 / len(self.phases)) * np.cos(z @ self.frequencies + self.phases)
        return np.column_stack([f, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.bounds, self.values)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            low = pools[-1]
            low[:] = [(low[0] * low[1] + value * weight) / (low[1] + weight), low[1] + weight, low[2] + size]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _summed(measured: DataFrame, arrays, size: int) -> np.ndarray:
    """The sum over all rows of ``arrays(x, y)``, added up within and then between groups of partitions."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += arrays(np.array(batch.column(0).to_pylist()), batch.column(1).to_numpy())
        yield pa.record_batch([pa.array([TaskContext.get().partitionId() % 16]), pa.array([total.tolist()])], names=["part", "total"])

    def add(pdf):
        return pdf.iloc[:1].assign(total=[np.sum(np.stack(pdf["total"]), axis=0)])

    schema = "part long, total array<double>"
    rows = measured.mapInArrow(partial, schema).groupBy("part").applyInPandas(add, schema).collect()  # at most 16 rows
    return np.sum([r.total for r in rows], axis=0)


def fit_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, training_documents: int = 40_000,
                features: int = 256, ridge: float = 1e-3, seed: int = 7) -> QualityModel | None:
    """Fit on at most ``training_documents`` labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Partitions add up the normal equations of the
    ridge regression, so only sums reach the driver. The counts of labels per raw score then
    give the calibration. Returns None if there is nothing to learn from.
    """
    ship_package(spark)
    path = new_work_dir(spark, "quality-training")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([statistics(t) for t in batch.column(0).to_pylist()], pa.list_(pa.float64())),
                                   batch.column(1).cast(pa.float64())], names=["x", "y"])

    schema = "x array<double>, y double"
    training_texts(documents, labels, "quality", training_documents).mapInArrow(measure, schema).write.mode("overwrite").parquet(path)
    measured = spark.read.schema(schema).parquet(path)
    moments = _summed(measured, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]), 1 + 2 * STATISTICS)
    if not moments[0]:
        return None
    mean = moments[1:1 + STATISTICS] / moments[0]
    spread = np.sqrt(np.maximum(moments[1 + STATISTICS:] / moments[0] - mean**2, 1e-6))
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, spread, rng.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, features)), rng.uniform(0, 2 * np.pi, features),
                         np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        f = model.features(x)
        return np.concatenate([(f.T @ f).ravel(), f.T @ y])

    width = features + 1
    sums = _summed(measured, equations, width * width + width)
    model.weights = np.linalg.solve(sums[:width * width].reshape(width, width) + ridge * moments[0] / features * np.eye(width), sums[width * width:])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        place = np.minimum((model.raw(x) * SCORE_BINS).astype(int), SCORE_BINS - 1)
        return np.concatenate([np.bincount(place, minlength=SCORE_BINS), np.bincount(place, y, SCORE_BINS)])

    counts = _summed(measured, histogram, 2 * SCORE_BINS)
    seen = np.flatnonzero(counts[:SCORE_BINS])
    total = counts[seen]
    model.bounds = (seen + 0.5) / SCORE_BINS
    model.values = isotonic(counts[seen + SCORE_BINS] / total, total)
    return model


def score_quality(spark: SparkSession, documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``quality`` (0 to 1) of every document, from its whole text.

    A null text counts as empty. Without a model every score is 0.5. Repeated rows are scored
    each; an empty table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    ship_package(spark)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = (np.full(batch.num_rows, 0.5) if model is None else
                          model.score(np.array([statistics(t.as_py() or "") for t in batch.column(1)])))
                yield pa.record_batch([batch.column(0), pa.array(scores)], names=["doc_id", "quality"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(score, "doc_id long, quality double"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality, with whether its label was kept from the training."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit_quality(spark, documents, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(spark, documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))
