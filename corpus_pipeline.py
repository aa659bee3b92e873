"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.llm import bpe, quality_rules, secret_scan, simhash, source_mix
from strewn.llm.tables import read_table, stored


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row as one column ``row`` beside the columns that an operation reads.

    What the operation adds can then not replace a column of the input.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    ensemble = quality_rules.learn_quality(docs.where(~quality_rules.held_out(F.col("doc_id"))), read_table(spark, tables_dir, "labels"))
    scored = quality_rules.with_quality(_packed(docs, "text"), ensemble)
    return scored.where(F.col("score") >= quality_rules.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    Rows that share a doc_id and a text are one document and stay or go together;
    rows without a doc_id stay.
    """
    groups = simhash.near_duplicate_groups(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    found = secret_scan.with_secrets(_packed(docs, "doc_id", "text"))
    text = secret_scan.redacted(F.col("text"), F.col("secrets")).alias("text")
    clean = found.select("row", text)
    size = F.coalesce(F.length("text").cast("long"), F.col("row.n_chars")) if "n_chars" in docs.columns else None
    changed = {"text": F.col("text"), "n_chars": size}
    return clean.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once, or up to three times."""
    size = source_mix.word_count(F.col("text"))
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    mixed = source_mix.with_copies(_packed(docs, "doc_id", "source", "text"), source_mix.mixing_plan(sizes), size)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select("doc_id", "source", bpe.encoded(spark, F.col("text"), path).alias("ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pipeline over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, tables_dir), f"corpus-stage-{number}")
    return docs
