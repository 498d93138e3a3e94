"""Score documents for toxicity by a weighted lexicon, matched in one pass over the text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.labelled import is_held_out, training_texts
from tremor.session import new_work_dir, ship_package

#: Letters of other scripts, digits and signs that stand in for Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a",
}
FOLD = {c: " " for c in range(128) if not chr(c).isalnum()} | {ord(c): to for c, to in LOOKALIKES.items()}
#: Shortest and longest word start that can be learned as a stem.
STEM = (3, 10)


def fold(text: str) -> str:
    """Lower case, lookalikes as Latin letters, and signs as spaces, with a space at each end."""
    return f" {text.lower().translate(FOLD)} "


@dataclass
class Lexicon:
    """Weights of patterns, which start with a space: ``" word "`` or, as a stem, ``" wor"``.

    An exception phrase takes back the weight of the pattern it holds. ``curve`` turns the
    weight found and its share of the text into a probability.
    """

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-10.0, 0.0, 0.0)

    def matcher(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for pattern, weight in (self.weights | {p: -w for p, w in self.exceptions.items()}).items():
            machine.add_word(pattern, weight)
        if len(machine):
            machine.make_automaton()
        return machine


def _strength(matcher: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Weight found in a text, and per thousand characters, both on a logarithmic scale."""
    folded = fold(text)
    total = max(0.0, sum(weight for _, weight in matcher.iter(folded))) if len(matcher) else 0.0
    return float(np.log1p(total)), float(np.log1p(1000 * total / (len(folded) + 200)))


def _word_patterns(text: str) -> set[str]:
    found = set()
    for word in set(fold(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in range(STEM[0], min(len(word), STEM[1] + 1)))
    return found


def _counted(training: DataFrame, patterns) -> DataFrame:
    """In how many toxic and other documents each pattern of ``patterns(text)`` occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(patterns(text))
        names = list(counts[0] | counts[1])
        yield pa.record_batch([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
                              names=["pattern", "clean", "toxic"])

    return (training.mapInArrow(count, "pattern string, clean long, toxic long")
            .groupBy("pattern").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _choose(rows: list, clean: int, toxic: int) -> dict[str, float]:
    """Weights by log odds, without patterns that a longer or shorter one explains."""
    weight = {r.pattern: float(np.log((r.toxic + 0.5) / (toxic + 1)) - np.log((r.clean + 0.5) / (clean + 1))) for r in rows}
    support = {r.pattern: r.toxic for r in rows}
    kept: dict[str, float] = {}
    longer = defaultdict(int)
    for pattern in sorted(weight, key=len, reverse=True):
        for n in range(STEM[0] + 1, len(pattern)):
            longer[pattern[:n]] = max(longer[pattern[:n]], support[pattern])
    for pattern in sorted(weight, key=len):
        starts = (pattern[:n] for n in range(STEM[0] + 1, len(pattern)))
        if longer[pattern] < 0.9 * support[pattern] and not any(kept.get(s, -9) >= weight[pattern] - 1 for s in starts):
            kept[pattern] = weight[pattern]
    return kept


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a light penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(3), np.diag([1e-6, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def fit_lexicon(spark: SparkSession, documents: DataFrame, labels: DataFrame, training_documents: int = 20_000,
                patterns: int = 5_000, least_support: int = 4, least_weight: float = 2.5) -> Lexicon:
    """Learn words, stems, exception phrases and the curve from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``training_documents`` of those that
    are not held out are used, and at most ``patterns`` patterns kept, so the model is small at
    any size of input. Without a toxic and a clean example the lexicon is empty.
    """
    ship_package(spark)
    path = new_work_dir(spark, "toxicity-training")
    training_texts(documents, labels, "toxic", training_documents).write.mode("overwrite").parquet(path)
    training = spark.read.schema("text string, label int").parquet(path)
    sizes = {r.label: r["count"] for r in training.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not (clean and toxic):
        return Lexicon()
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (_counted(training, _word_patterns).filter((F.col("toxic") >= least_support) & (odds >= least_weight))
             .orderBy((odds * F.log1p("toxic")).desc(), "pattern").limit(patterns).collect())
    lexicon = Lexicon(_choose(found, clean, toxic))

    words = re.compile("|".join(sorted(map(re.escape, lexicon.weights), key=len, reverse=True)) or r"(?!)")

    def phrases(text: str) -> set[str]:
        """Each match with the rest of its word and the next word."""
        folded = " ".join(fold(text).split())
        folded = f" {folded} "
        return {folded[m.start():folded.find(" ", folded.find(" ", m.start() + 1) + 1) + 1] for m in words.finditer(folded)}

    harmless = (_counted(training, phrases).filter((F.col("clean") >= least_support) & (F.col("toxic") * clean < F.col("clean") * toxic))
                .orderBy(F.col("clean").desc(), "pattern").limit(patterns).collect())
    lexicon.exceptions = {r.pattern: lexicon.weights[m[0]] for r in harmless if (m := words.match(r.pattern))}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            x = np.array([_strength(matcher, t) for t in batch.column(0).to_pylist()]).reshape(-1, 2)
            yield pa.record_batch([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column(1)], names=["total", "share", "label"])

    points = training.mapInArrow(measure, "total double, share double, label int").toPandas()
    lexicon.curve = _fit_curve(points[["total", "share"]].to_numpy(), points["label"].to_numpy())
    return lexicon


def score_toxicity(spark: SparkSession, documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1) of every document, from its whole text.

    A null text counts as empty and gets the score of a text without matches. Repeated rows
    are scored each; an empty table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    ship_package(spark)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, (base, total, share) = lexicon.matcher(), lexicon.curve
        for batch in batches:
            x = np.array([_strength(matcher, t.as_py() or "") for t in batch.column(1)]).reshape(-1, 2)
            p = 1 / (1 + np.exp(-np.clip(base + total * x[:, 0] + share * x[:, 1], -30, 30)))
            yield pa.record_batch([batch.column(0), pa.array(p)], names=["doc_id", "toxicity"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(score, "doc_id long, toxicity double"))


def remove_toxic(spark: SparkSession, documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose toxicity is below ``threshold``; no shuffle is needed."""
    ship_package(spark)
    text_at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, (base, total, share) = lexicon.matcher(), lexicon.curve
        least = np.log(threshold / (1 - threshold)) - base
        for batch in batches:
            x = np.array([_strength(matcher, t.as_py() or "") for t in batch.column(text_at)]).reshape(-1, 2)
            yield batch.filter(pa.array(total * x[:, 0] + share * x[:, 1] < least))

    return documents.mapInArrow(keep, documents.schema)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, with whether its label was kept from the training."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    lexicon = fit_lexicon(spark, documents, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_toxicity(spark, documents, lexicon).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
