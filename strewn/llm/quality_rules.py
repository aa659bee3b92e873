"""Text quality from a sparse ensemble of rules.

Small regression trees are grown one after another on what the earlier ones
leave unexplained.  Every path from a root becomes a rule, a conjunction of
limits on text statistics.  A logistic regression with an L1 penalty keeps few
rules, which are compiled into one column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.llm.tables import read_table

TRAINING_ROWS = 20_000  # labelled documents, about, whose statistics the fit may see
THRESHOLD = 0.7
TREES, DEPTH, CUTS = 30, 3, 32
PENALTY = 0.002


STATISTICS = (
    "chars", "word_length", "distinct_words", "repeated_words", "distinct_lines", "line_words",
    "capitals", "digits", "stops", "marks", "bars",
)
_CHARACTERS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?#$%&*+=<>@^_|~\\/{}[]", b"|")


def text_statistics(text: str) -> tuple[float, ...]:
    """The statistics of a whole text: sizes, and shares of its words, lines and bytes."""
    data = text.encode()
    words, lines, size = data.split(), data.split(b"\n"), max(len(data), 1)
    count = max(len(words), 1)
    return (
        math.log1p(len(data)),
        len(data) / count,
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        math.log1p(len(words) / len(lines)),
        *((len(data) - len(data.translate(None, kind))) / size for kind in _CHARACTERS),
    )


@dataclass(frozen=True)
class Rule:
    """``limits`` are ``(statistic, above, value)``: all must hold."""

    limits: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        tests = (F.col("_statistics")[name] > value if above else F.col("_statistics")[name] <= value for name, above, value in self.limits)
        return reduce(lambda a, b: a & b, tests)

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        tests = (table[name].to_numpy() > value if above else table[name].to_numpy() <= value for name, above, value in self.limits)
        return reduce(np.logical_and, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    bias: float

    def column(self) -> Column:
        """The chance, 0 to 1, that a text is good, from its column ``_statistics``."""
        total = F.lit(self.bias)
        for rule in self.rules:
            total = total + F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _grow(binned: np.ndarray, cuts: list[np.ndarray], names: list[str], target: np.ndarray) -> tuple[list[Rule], np.ndarray]:
    """The paths of one tree, and its prediction for each row."""
    rules, prediction = [], np.full(len(target), target.mean())
    nodes = [((), np.arange(len(target)))]
    for _ in range(DEPTH):
        grown = []
        for limits, rows in nodes:
            best = (1e-9, None)
            for f, edges in enumerate(cuts):
                size = np.cumsum(np.bincount(binned[rows, f], minlength=len(edges) + 1))[:-1]
                total = np.cumsum(np.bincount(binned[rows, f], target[rows], minlength=len(edges) + 1))
                rest, total = total[-1] - total[:-1], total[:-1]
                enough = (size >= 10) & (len(rows) - size >= 10)
                gain = np.where(enough, total**2 / np.maximum(size, 1) + rest**2 / np.maximum(len(rows) - size, 1), 0) - target[rows].sum() ** 2 / len(rows)
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), (f, int(gain.argmax())))
            if best[1]:
                f, cut = best[1]
                for above in (False, True):
                    part = rows[(binned[rows, f] > cut) == above]
                    path = (*limits, (names[f], above, float(cuts[f][cut])))
                    prediction[part] = target[part].mean()
                    rules.append(Rule(path))
                    grown.append((path, part))
        nodes = grown
    return rules, prediction


def fit_rules(table: pd.DataFrame, labels: np.ndarray, penalty: float = PENALTY, seed: int = 1) -> RuleEnsemble:
    """Fit on statistics and 0/1 labels; without both labels the result is the share of ones."""
    labels = np.asarray(labels, dtype=float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return RuleEnsemble((), bias)
    random, names = np.random.default_rng(seed), list(table.columns)
    values = table.to_numpy(float)
    cuts = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, CUTS + 2)[1:-1])) for f in range(len(names))]
    binned = np.stack([np.searchsorted(edges, values[:, f], side="left") for f, edges in enumerate(cuts)], axis=1)
    paths: dict[tuple, Rule] = {}
    score = np.full(len(labels), bias)
    for _ in range(TREES):
        rows = random.permutation(len(labels))[: max(len(labels) // 2, 50)]
        rules, _ = _grow(binned[rows], cuts, names, (labels - _sigmoid(score))[rows])
        for rule in rules:
            paths.setdefault(tuple(sorted(rule.limits)), rule)
        leaves = [rule for rule in rules if len(rule.limits) == max(len(r.limits) for r in rules)]
        for leaf in leaves:
            inside = leaf.holds(table)
            if inside.any():
                score[inside] += np.clip(2 * (labels - _sigmoid(score))[inside].mean(), -1, 1)
    rules = list(paths.values())
    held = np.stack([rule.holds(table) for rule in rules], axis=1).astype(np.float64)
    weights, ahead, speed = np.zeros(len(rules)), np.zeros(len(rules)), 1.0
    step = 4 / max(np.linalg.norm(held.T @ held / len(labels), 2) + 1, 1e-9)
    for _ in range(600):  # accelerated proximal gradient
        error = _sigmoid(held @ ahead + bias) - labels
        moved = ahead - step * (held.T @ error) / len(labels)
        bias -= step * error.mean()
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead = new + (speed - 1) / faster * (new - weights)
        weights, speed = new, faster
    return RuleEnsemble(tuple(Rule(r.limits, float(w)) for r, w in zip(rules, weights) if w), float(bias))


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct ``_statistics`` of its column ``text``; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(text_statistics, texts.fillna("")), columns=list(STATISTICS), dtype=float)

    return documents.withColumn("_statistics", measure("text"))


def learn_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on about ``rows`` of the labelled documents, chosen by a hash of the doc_id.

    ``labels`` holds ``(doc_id, quality)``; rows without a label are left out.
    """
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = rows / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # Only so many labels are chosen at any size, so they can go to every task.
    learned = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = with_statistics(learned).select("doc_id", "quality", "_statistics.*").toPandas().sort_values(["doc_id", *STATISTICS])
    return fit_rules(table[list(STATISTICS)].reset_index(drop=True), table["quality"].to_numpy())


def with_quality(documents: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``documents`` with a column ``score``, the chance that the text is good; one of that name is replaced."""
    measured = with_statistics(documents.drop("score"))
    return measured.withColumn("score", ensemble.column()).drop("_statistics")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id; never learned from.  A null id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score and whether it passes; repeated rows give repeated results."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ensemble = learn_quality(documents.where(~held_out(F.col("doc_id"))), read_table(spark, tables_dir, "labels"))
    scored = with_quality(documents, ensemble)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
