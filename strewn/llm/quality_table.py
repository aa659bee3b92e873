"""Quality rules: a table of limits on text ratios, compiled into one projection.

Everything is a Spark expression; no Python runs in the tasks and nothing is
shuffled.  Repeated passages are found inside each text by sorting the hashes
of its three-word windows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewn.llm.tables import read_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3  # words
# Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it that for was on are as with by this be at or from an not "
    "der die das und ist in den von zu mit sich des auf für nicht ein eine im dem "
    "le la les de des et en un une du est que pour dans qui sur pas au par "
    "el los las y que en se del por con una su para es lo como"
).split()

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Statistic, least and greatest allowed value.  A text is kept if all hold.
LIMITS = (
    ("word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.05, None),
    ("duplicate_line_share", None, 0.3),
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out only once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many of the words lie in a window of words that the array holds twice or more.

    Windows are compared by 64-bit hashes.
    """
    windows = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(windows, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window))))

    def places(hashes: Column) -> Column:
        """Where the repeated windows start, in order."""
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def is_twin(marked: Column, one: Column, k: Column) -> Column:
            return (F.get(marked, k - 1)["h"] == one["h"]) | (F.get(marked, k + 1)["h"] == one["h"])

        twins = _once(marked, lambda m: F.filter(m, lambda one, k: F.coalesce(is_twin(m, one, k), F.lit(False))))
        return F.sort_array(F.transform(twins, lambda one: one["i"]))

    def covered(starts: Column) -> Column:
        """Words under the windows; neighbouring windows overlap."""
        gaps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _once(places(hashes), covered)).otherwise(0)

    return F.when(F.size(words) > window, _once(hashes, count)).otherwise(0)


def with_text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole ``text`` that the rules use; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    stops = [*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: word.isin(stops))).cast("long").alias("n_stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long")
    counts = F.struct(_once(words, of_words).alias("w"), _once(lines, of_lines).alias("l"), symbols.alias("n_symbols"))
    # As rows of a generator the counts are not worked out again for every filter put on them later.
    return documents.select("doc_id", F.inline(F.array(counts))).select("doc_id", "w.*", "l.*", "n_symbols")


def judged(documents: DataFrame, limits=LIMITS) -> DataFrame:
    """The counts of ``documents (doc_id, text)`` with ``base_failed`` and the verdict ``kept``.

    A text with fewer than 50 words, or with more than half of its words in
    repeated windows, fails whatever the limits say; so do null and empty texts.
    Repeated rows are judged one by one, a null doc_id stays null, and other
    columns are not read.  The stop words are of four languages: pass other
    limits for texts in others.
    """
    ratios = {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "stop_word_share": F.try_divide("n_stop_words", "n_words"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
    }
    tests = [ratios[name] >= least for name, least, _ in limits if least is not None]
    tests += [ratios[name] <= most for name, _, most in limits if most is not None]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept = ~F.col("base_failed") & F.coalesce(reduce(Column.__and__, tests, F.lit(True)), F.lit(False))
    return with_text_counts(documents).withColumn("base_failed", failed).withColumn("kept", kept)


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged(read_table(spark, tables_dir, "documents"))
