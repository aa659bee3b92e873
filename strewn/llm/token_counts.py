"""Token counts at every prefix of a text.

For each prefix of a word a table keeps where its last token starts, found from
the entries before it; the token count of any prefix is then a short walk back.
Counts of whole texts, token limits and truncation points are read off these
tables and their running sums; nothing is encoded again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.llm.tables import read_table
from strewn.llm.vocabulary import Recent, Vocabulary, file_text, vocabulary

REMEMBERED_WORDS = 150_000


class PrefixCounter:
    """Prefix tables of words and what follows for texts; recent words are remembered."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self._recent = Recent(REMEMBERED_WORDS)

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of each prefix of a word, by UTF-8 bytes, if the text ended there."""
        symbols = self.vocab.symbols(word)
        starts, counts = self._table(symbols)
        return [counts[self.vocab.last_token(symbols, n, starts, self.vocab.end)] + 1 for n in range(1, len(symbols) + 1)]

    def _table(self, symbols: str) -> tuple[list[int], list[int]]:
        """For each prefix shorter than the word: where its last token starts, and its tokens."""
        starts, counts = [0], [0]
        for size in range(1, len(symbols)):
            start = self.vocab.last_token(symbols, size, starts)
            starts.append(start)
            counts.append(counts[start] + 1)
        return starts, counts

    def _total(self, word: str | int) -> int:
        if isinstance(word, int):
            return 1
        symbols = self.vocab.symbols(word)
        starts, counts = self._table(symbols)
        return counts[self.vocab.last_token(symbols, len(symbols), starts, self.vocab.end)] + 1

    def text_prefixes(self, text: str) -> array:
        """Tokens up to the end of each word of the text."""
        words = self.vocab.words(text)
        fresh = self._recent.missing(set(words))
        totals = self._recent.known
        for word in fresh:
            totals[word] = self._total(word)
        return array("q", accumulate(map(totals.__getitem__, words)))


@lru_cache(maxsize=1)
def _counter(spec: str) -> PrefixCounter:
    """One counter for each Python process, so that tasks share what it remembers."""
    return PrefixCounter(vocabulary(spec))


def token_counts(spark: SparkSession, text: Column, vocabulary_path: str, limit: int) -> Column:
    """``n_tokens`` of a text, and ``fitting_words``: how many words from its start take at most ``limit`` tokens."""
    spec = spark.sparkContext.broadcast(file_text(vocabulary_path))

    @F.pandas_udf("n_tokens long, fitting_words long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(spec.value)
        for texts in batches:
            rows = []
            for text in texts.fillna(""):
                prefixes = counter.text_prefixes(text)
                rows.append((prefixes[-1] if prefixes else 0, int(np.searchsorted(prefixes, limit, side="right"))))
            yield pd.DataFrame(rows, columns=["n_tokens", "fitting_words"])

    return counts(text)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, whether they exceed the limit, and how many words fit it.

    A null text counts as empty.  Repeated rows give repeated results.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(spark, F.col("text"), path, limit).alias("t"),
    )
    return counted.select("doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > limit).alias("over_limit"), "t.fitting_words")
