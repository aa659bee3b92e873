"""Byte-pair encoding and decoding of whole texts.

The distinct words of a batch are walked in order, which is the depth-first
order of their prefix tree.  Each step keeps the last token of the prefix it
stands on, so a prefix that many words share is encoded once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.llm.tables import read_table
from strewn.llm.vocabulary import Recent, Vocabulary, file_text, vocabulary

REMEMBERED_WORDS = 150_000
TEXTS_AT_ONCE = 200


def encode_words(vocab: Vocabulary, words: Iterable[str]) -> dict[str, list[int]]:
    """Token ids of each distinct word (rows of byte symbols)."""
    encoded: dict[str, list[int]] = {}
    before = ""
    starts = [0]  # of the last token, for each prefix of the word before
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix([before, word]))
        del starts[shared + 1 :]
        for size in range(len(starts), len(word)):
            starts.append(vocab.last_token(word, size, starts))
        start = vocab.last_token(word, len(word), starts, vocab.end)
        ids = [vocab.ids[word[start:] + vocab.end]]
        while start:
            ids.append(vocab.ids[word[starts[start] : start]])
            start = starts[start]
        encoded[word] = ids[::-1]
        before = word
    return encoded


class Encoder:
    """Encodes texts, remembering the ids of recent words."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self._recent = Recent(REMEMBERED_WORDS)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            rows = [self.vocab.words(text) for text in texts[at : at + TEXTS_AT_ONCE]]
            fresh = self._recent.missing(set().union(*rows))
            known = self._recent.known
            known.update({i: np.array([i], dtype="<u4").tobytes() for i in fresh if isinstance(i, int)})
            words = {self.vocab.symbols(word): word for word in fresh if isinstance(word, str)}
            for symbols, ids in encode_words(self.vocab, words).items():
                known[words[symbols]] = np.array(ids, dtype="<u4").tobytes()
            for row in rows:
                yield np.frombuffer(b"".join(map(known.__getitem__, row)), dtype="<u4")

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """The ids of all texts in order, in arrays of few texts, so that memory never holds those of a whole batch."""
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                few = [text or "" for text in texts.slice(at, TEXTS_AT_ONCE).to_pylist()]
                yield pa.array([ids.view(np.int32) for ids in self.encode(few)], pa.list_(pa.int32()))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings with a blank between them, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.vocab.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _encoder(spec: str) -> Encoder:
    """One encoder for each Python process, so that tasks share what it remembers."""
    return Encoder(vocabulary(spec))


def encoded(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """The token ids of a text, ``array<int>``; null counts as empty."""
    spec = spark.sparkContext.broadcast(file_text(vocabulary_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encoder(spec.value).encode_batches(batches)

    return encode(text)


def round_trip(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Digests of a text's token ids and of the text they decode to, without keeping either."""
    spec = spark.sparkContext.broadcast(file_text(vocabulary_path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(spec.value)
        for texts in batches:
            rows = [
                (
                    len(ids),
                    hashlib.sha256(ids.tobytes()).hexdigest(),
                    hashlib.sha256(encoder.decode(ids).encode()).hexdigest(),
                )
                for ids in encoder.encode(texts.fillna("").tolist())
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def documents_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: token count, digest of the ids, digest of the decoded text.

    A null or empty text has no tokens.  Repeated rows give repeated results.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return documents.select("doc_id", round_trip(spark, F.col("text"), path).alias("r")).select("doc_id", "r.*")
