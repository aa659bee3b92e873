"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of a lower-cased text's UTF-8
bytes; each filter's highest response goes to a softmax over languages.  A
text is cut into windows whole, and its windows' probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.llm.tables import read_table

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
TRAINING_TEXTS = 1000  # of each language, about; the fit's only sample
UNKNOWN = "und"
TRAINING_WINDOWS = 3  # of each sampled text, chosen at random; the fit sees no others
AT_ONCE = 4096  # windows, about, that are classified together


def windows(text: str) -> np.ndarray:
    """The text's bytes in rows of fixed length, the last one filled up with zeros."""
    data = text.lower().encode()
    return np.frombuffer(data.ljust(-(-len(data) // WINDOW) * WINDOW, b"\0"), dtype=np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``filters[i][k]`` is what each byte adds at place ``k`` of the filters of the ``i``-th width."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """For each width, all filters at all places: ``(rows, places, filters)``."""
        found = []
        for table in self.filters:
            places = WINDOW - len(table) + 1
            total = table[0][rows[:, :places]]
            for k in range(1, len(table)):
                total += table[k][rows[:, k : k + places]]
            found.append(total)
        return found

    def output(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        parts = [rows[at : at + 64] for at in range(0, len(rows), 64)]
        return np.concatenate([self.output(np.concatenate([r.max(axis=1) for r in self.responses(p)], axis=1)) for p in parts])


def train(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 0.01, seed: int = 1, per_text: int = TRAINING_WINDOWS) -> ByteNetwork:
    """Fit by Adam on ``per_text`` windows of each text; the same input gives the same network."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    picked, labels = [], []
    for text, language in zip(texts, languages):
        rows = windows(text)
        for row in rows[random.permutation(len(rows))[:per_text]]:
            picked.append(row)
            labels.append(names.index(language))
    rows, labels = np.array(picked, dtype=np.uint8).reshape(-1, WINDOW), np.array(labels, dtype=np.int64)
    network = ByteNetwork(
        names,
        [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
        np.zeros(len(names), dtype=np.float32),
    )
    values = [*network.filters, network.weights, network.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch, wanted = rows[order[at : at + 64]], labels[order[at : at + 64]]
            responses = network.responses(batch)
            pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
            error = network.output(pooled)
            error[np.arange(len(batch)), wanted] -= 1
            error /= len(batch)
            to_pooled = error @ network.weights.T
            slopes = [np.zeros_like(table) for table in network.filters]
            each = np.arange(len(batch))[:, None]
            for i, response in enumerate(responses):
                highest = response.argmax(axis=1)  # (rows, filters)
                share = to_pooled[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(WIDTHS[i]):
                    np.add.at(slopes[i][k], (batch[each, highest + k], np.arange(FILTERS)), share)
            step += 1
            for value, slope, mean, square in zip(values, [*slopes, pooled.T @ error, error.sum(axis=0)], means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def training_sample(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> pd.DataFrame:
    """About ``per_language`` rows ``(text, lang)`` of each language, chosen by a hash of the text."""
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    chosen = F.lit(False)
    for language, count in counts.items():
        chosen = chosen | ((F.col("lang") == language) & (share < per_language / count))
    return labelled.where(chosen).toPandas().sort_values(["lang", "text"])


def predicted_language(text: Column, network: ByteNetwork) -> Column:
    """``lang_pred`` and its probability ``score``; a text that is null or has no letter is ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*network.languages, UNKNOWN], dtype=object)
        for texts in batches:
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            places, rows = [], []

            def classify() -> None:
                starts = np.cumsum([0, *map(len, rows[:-1])])
                means = np.add.reduceat(network.probabilities(np.concatenate(rows)), starts) / np.array([[len(r)] for r in rows])
                best[places], score[places] = means.argmax(axis=1), np.minimum(means.max(axis=1), 1.0)
                places.clear()
                rows.clear()

            waiting = 0
            for i, text in enumerate(texts):
                if text and network.languages and any(map(str.isalpha, text)):
                    places.append(i)
                    rows.append(windows(text))
                    waiting += len(rows[-1])
                    if waiting >= AT_ONCE:
                        classify()
                        waiting = 0
            if rows:
                classify()
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return predict(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language; a fifth of the documents, by a checksum of the id, is never learned from.

    A null doc_id counts as held out.  Repeated rows give repeated results.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    sample = training_sample(documents.where(~held_out))
    network = train(sample["text"].tolist(), sample["lang"].tolist())
    guessed = documents.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), network).alias("p"))
    return guessed.select("doc_id", "held_out", "p.lang_pred", "p.score")
