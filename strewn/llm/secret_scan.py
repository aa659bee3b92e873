"""Finding credentials in texts with a trigram index.

From each rule's pattern a Boolean query over trigrams is derived: every match
holds, for each clause, all trigrams of at least one option.  An inverted index
lists the documents that hold each trigram of these queries.  Intersecting its
postings leaves few documents on which a pattern is then run.  A rule whose
pattern has no mandatory trigram is run on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.llm.tables import read_table, stored

MAX_OPTIONS = 16
WORD_BITS = 63  # trigrams that one long column can mark


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``length`` characters.

    Matches are taken from the left without overlap before short ones are
    dropped.  Patterns must mean the same in Java and Python.
    """

    kind: str
    pattern: str
    length: int = 0
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        length=12,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", length=18),
    Rule("hex", "[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses, each with options of lower-case trigrams: a match holds one whole option of every clause."""
    clauses: list[list[frozenset[str]]] = []

    def covering(string: str) -> frozenset[str]:
        """Side by side, trigrams cover a string; those that overlap them would say little more."""
        return frozenset(string[i : i + 3] for i in [*range(0, len(string) - 3, 3), len(string) - 3])

    def close(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            clauses.append(sorted({covering(s) for s in strings}, key=sorted))
        return {""}

    def options(item) -> tuple[set[str] | None, bool]:
        """What a pattern item matches, or None if that is too much to list; and whether more of it may follow."""
        kind, value = str(item[0]), item[1]
        if kind == "LITERAL":
            return {chr(value).lower()}, False
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(v).lower() for _, v in value}, False
        if kind == "SUBPATTERN":
            return sequence(value[3]), False
        if kind == "BRANCH":
            branches = [sequence(branch) for branch in value[1]]
            return (None if None in branches else set().union(*branches)), False
        if kind == "MAX_REPEAT":
            least, most, repeated = value
            once = sequence(repeated)
            if once is not None and most == 1:
                return once | ({""} if least == 0 else set()), False
            if once is not None and least >= 1:
                return once, True
        return None, False

    def sequence(items) -> set[str] | None:
        strings = {""}
        for item in items:
            more, open_ended = options(item)
            if more is None or open_ended or len(strings) * len(more) > MAX_OPTIONS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    def flat(items):
        """Groups that are not simple strings are read item by item."""
        for item in items:
            if str(item[0]) == "SUBPATTERN" and sequence(item[1][3]) is None:
                yield from flat(item[1][3])
            else:
                yield item

    strings = {""}
    for item in flat(regex_parser.parse(pattern)):
        more, open_ended = options(item)
        if more is None:
            strings = close(strings)
        elif len(strings) * len(more) > MAX_OPTIONS:
            strings = close(strings)
            strings = more if len(more) <= MAX_OPTIONS else {""}
        else:
            strings = {a + b for a in strings for b in more}
        if open_ended:
            strings = close(strings)
    close(strings)
    return clauses


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index ``(trigram, doc_id)`` of ``documents (doc_id, text)`` for these trigrams, letter case aside."""
    # A column of its own, or the text would be lower-cased once for each trigram.
    lowered = documents.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains(F.col("lowered"), F.lit(t)), F.lit(t)) for t in trigrams)))
    # The plain explode() would add a filter on its input, which looks for every trigram a second time.
    return lowered.select("doc_id", held.alias("held")).select(F.explode_outer("held").alias("trigram"), "doc_id").where("trigram is not null")


def candidates(postings: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(doc_id, kinds)``: the rules whose trigram query the documents' postings satisfy."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = _trigrams(rules)
    words = [trigrams[i : i + WORD_BITS] for i in range(0, len(trigrams), WORD_BITS)]

    def held(word: list[str]) -> Column:
        """A bit for each of the word's trigrams that a document holds."""
        bit = reduce(lambda rest, t: F.when(F.col("trigram") == t, F.lit(1 << word.index(t))).otherwise(rest), word, F.lit(0).cast("long"))
        return F.bit_or(bit)

    def whole(option: frozenset[str]) -> Column:
        masks = {i: sum(1 << word.index(t) for t in option.intersection(word)) for i, word in enumerate(words)}
        return reduce(lambda a, b: a & b, (F.col(f"held_{i}").bitwiseAND(F.lit(mask).cast("long")) == mask for i, mask in masks.items() if mask))

    satisfied = {
        kind: reduce(lambda a, b: a & b, (reduce(lambda a, b: a | b, map(whole, clause)) for clause in clauses))
        for kind, clauses in queries.items()
    }
    kinds = F.array_compact(F.array(*(F.when(passes, F.lit(kind)) for kind, passes in satisfied.items())))
    intersected = postings.groupBy("doc_id").agg(*(held(word).alias(f"held_{i}") for i, word in enumerate(words)))
    return intersected.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _trigrams(rules: list[Rule]) -> list[str]:
    return sorted({t for rule in rules for clause in trigram_query(rule.pattern) for option in clause for t in option})


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans ``(start, order, end, kind)`` of a rule's matches, in characters, the end exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("counted"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + match["size"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(match["counted"] >= rule.length, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), kept.alias("spans"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(found, empty, step, lambda done: done["spans"])).otherwise(empty["spans"])


def with_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``documents`` with a column ``secrets``: the spans of all rules' matches, by start and then rule.

    All other columns stay, but one named ``secrets`` is replaced.  A null text
    has no secrets.  Rows that share a doc_id share candidates only; each is
    scanned itself.
    """
    documents = documents.drop("secrets")
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    postings = stored(trigram_postings(documents.select("doc_id", "text"), _trigrams(indexed)), "trigram-postings")
    found = candidates(postings, indexed).select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    joined = documents.join(found, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    text = F.coalesce("text", F.lit(""))
    spans = []
    for order, rule in enumerate(rules):
        own = matches(text, rule, order)
        spans.append(F.when(F.array_contains("_kinds", rule.kind), own) if rule in indexed else own)
    present = F.array_sort(F.flatten(F.array_compact(F.array(*spans))))
    return joined.select(*(F.col(f"`{c}`") for c in documents.columns), present.alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each stretch covered by secrets replaced by the mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(before, F.lit(mark)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: matches of the base rules by kind, a digest of their places, and the places of all secrets."""
    scanned = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    secrets = F.col("secrets")
    counts = [_count(secrets, rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter(secrets, lambda s: s["order"] < len(BASE_RULES))
    return scanned.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(secrets).alias("spans"))
