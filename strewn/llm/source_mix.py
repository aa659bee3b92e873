"""Mixing sources to target token counts by entropy balancing.

Each document gets a rate, how often it should appear.  Of all rates that give
every source its target, those closest to one in entropy are
``exp(tilt * size)``, with one tilt per source and a cap.  The tilts are the
solution of a convex dual problem, found by Newton steps; each step is one
aggregate over the corpus.  Rates become whole copies by a hash of the
document, and a small shift per source takes up what rounding leaves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strewn.llm.tables import read_table, stored
from strewn.operators.ranking import global_rank

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
STEPS = 60
TOLERANCE = 1e-6
ROUNDING_BINS = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.translate(words, " \t\n\x0b\x0c\r", "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, size)``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them.  A target stops at ``most`` times its source's
    size; what exceeds it is shared again by weight among the others.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    named = global_rank(totals.where("source is not null"), "source", "place")
    last = totals.where("source is null").withColumn("place", F.lit(named.count() + 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    shares = stored(named.unionByName(last).withColumn("weight", weight), "source-weights")
    limit = F.col("source_size") * most
    level = 0.0  # target per weight
    while True:
        full = limit <= F.col("weight") * level
        left = shares.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, limit)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not left.weight or (left.total - (left.full or 0)) / left.weight <= level:
            break
        level = (left.total - (left.full or 0)) / left.weight
    return shares.select("source", "source_size", F.least(limit, F.col("weight") * level).cast("double").alias("target"))


def _rate(size: Column, tilt: Column, mean: Column) -> Column:
    return F.exp(F.least(tilt * size / mean, F.lit(math.log(MAX_COPIES))))


def _total(values: Column) -> Column:
    """Their sum, in decimals: unlike one of doubles it is the same in whatever order tasks add."""
    return F.sum(values.cast("decimal(28,6)")).cast("double")


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` each source's ``mean`` size and the ``tilt`` with which its rates meet the target."""
    counts = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    shape = counts.groupBy("source").agg(
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"), F.min("size").alias("smallest")
    )
    state = targets.join(shape.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    state = state.withColumn("mean", F.coalesce("mean", F.lit(1.0)))
    # At the upper end even the smallest document is at the cap.
    upper = F.coalesce(math.log(MAX_COPIES) * F.col("mean") / F.col("smallest"), F.lit(0.0))
    at_cap = F.col("target") >= MAX_COPIES * F.col("source_size")
    state = state.withColumns({"low": F.lit(-1e4), "high": upper, "tilt": F.when(at_cap, upper).otherwise(0.0)})
    state = stored(state, "tilts")
    size, x = F.col("size"), F.col("size") / F.col("mean")
    for _ in range(STEPS):
        rated = counts.withColumnRenamed("source", "s").join(state, F.col("source").eqNullSafe(F.col("s")))
        rate = _rate(size, F.col("tilt"), F.col("mean"))
        slope = F.when(rate < MAX_COPIES, rate * x).otherwise(0.0)
        sums = rated.groupBy("s").agg(_total(F.col("n") * size * rate).alias("taken"), _total(F.col("n") * size * slope).alias("slope"))
        state = state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
        error = F.col("taken") - F.col("target")
        open_ = (F.abs(error) > TOLERANCE * F.col("target")) & (F.col("high") - F.col("low") > 1e-12)
        state = stored(state.withColumn("open", F.coalesce(open_, F.lit(False))), "tilts")
        if state.where("open").isEmpty():
            break
        low = F.when(error < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(error > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(error, F.col("slope"))
        inside = newton.isNotNull() & (newton > low) & (newton < high)
        step = F.when(inside, newton).otherwise((low + high) / 2)
        state = state.select(
            "source", "source_size", "target", "mean", "smallest",
            F.when(F.col("open"), low).otherwise(F.col("low")).alias("low"),
            F.when(F.col("open"), high).otherwise(F.col("high")).alias("high"),
            F.when(F.col("open"), step).otherwise(F.col("tilt")).alias("tilt"),
        )
    return state.select("source", "source_size", "target", "mean", "tilt")


def _place(doc_id: Column, size: Column) -> Column:
    """A document's rate plus its own fixed fraction; whole parts are copies."""
    fraction = F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 32)) / float(1 << 32)
    return _rate(size, F.col("tilt"), F.col("mean")) + fraction


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source of ``sizes (doc_id, source, size)`` with all that ``copies`` needs.

    ``shift`` moves the rounding so far that the copies' words come as near to
    the target as a bin of documents allows.
    """
    solved = stored(balance(sizes, source_targets(sizes, weights)), "balanced")
    rated = sizes.withColumnRenamed("source", "s").join(solved, F.col("source").eqNullSafe(F.col("s")))
    place = _place(F.col("doc_id"), F.col("size"))
    bins = rated.select("source", "target", "size", F.least(F.floor(place), F.lit(MAX_COPIES)).alias("copies"), F.floor((place - F.floor(place)) * ROUNDING_BINS).cast("int").alias("bin"))
    bins = bins.groupBy("source", "target", "bin").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.sum(F.when(F.col("copies") < MAX_COPIES, F.col("size")).otherwise(0)).alias("more"),
        F.sum(F.when(F.col("copies") > 0, F.col("size")).otherwise(0)).alias("less"),
    )
    source = Window.partitionBy("source")
    up, down = source.orderBy(F.desc("bin")), source.orderBy("bin")
    sums = bins.select(
        "source",
        "bin",
        (F.col("target") - F.sum("taken").over(source)).alias("missing"),
        F.sum("more").over(up).alias("more"),
        F.sum("less").over(down).alias("less"),
    )
    choices = F.array(
        F.struct(F.lit(0.0).alias("shift"), F.abs("missing").alias("error")),
        F.struct((1 - F.col("bin") / ROUNDING_BINS).alias("shift"), F.abs(F.col("missing") - F.col("more")).alias("error")),
        F.struct((-(F.col("bin") + 1) / ROUNDING_BINS).alias("shift"), F.abs(F.col("missing") + F.col("less")).alias("error")),
    )
    steps = sums.select("source", F.explode(choices).alias("step"))
    best = steps.groupBy("source").agg(F.min(F.struct("step.error", F.abs("step.shift").alias("far"), "step.shift")).alias("best"))
    best = best.select(F.col("source").alias("s"), F.col("best.shift").alias("shift"))
    return stored(solved.join(best, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").na.fill(0.0, ["shift"]), "mixing-plan")


def with_copies(documents: DataFrame, plan: DataFrame, size: Column) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each.

    The plan has one row per source; the planner broadcasts it while it is small.
    """
    added = ["size", "source_size", "target", "copies"]
    kept = [c for c in documents.columns if c not in added]
    plan = plan.withColumnRenamed("source", "_source").select("_source", "source_size", "target", F.struct("mean", "tilt", "shift").alias("_plan"))
    joined = documents.withColumn("size", size).drop("source_size", "target").join(plan, F.col("source").eqNullSafe(F.col("_source")))
    fraction = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 32)) / float(1 << 32)
    place = _rate(F.col("size"), F.col("_plan.tilt"), F.col("_plan.mean")) + fraction
    # The shift is in whole bins, so it must meet the place's bin, not the place.
    binned = F.floor(place * ROUNDING_BINS) / ROUNDING_BINS
    copies = F.greatest(F.lit(0), F.least(F.lit(MAX_COPIES), F.floor(binned + F.col("_plan.shift")))).cast("int")
    return joined.withColumn("copies", copies).select(*(F.col(f"`{c}`") for c in kept), *added)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, its source's words and target, and the words that the mix takes from it."""
    documents = read_table(spark, tables_dir, "documents")
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = with_copies(sizes, mixing_plan(sizes), F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
