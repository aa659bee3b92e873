"""Formatting conversations as training windows of limited length.

Running sums of the turns' tokens cut a conversation between turns into
windows.  Each later window repeats the system turn and a little history before
its own turns.  The loss mask covers what the assistant says, but not in
repeated turns, so every target is learned once.

A turn is written as ``<s>role``, a line break, the text and ``</s>``.
Control strings inside roles and texts get a backslash after their first
character and backslashes are doubled, so reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUDGET = 512  # tokens of a window
HISTORY = 128  # of these, for repeated history
HISTORY_TURNS = 4
TOKEN = r"\w+|[^\w\s]"


def escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])(/?(?:[sn]>|INST\]))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    plain = F.regexp_replace(text, r"([<\[])\\(/?(?:[sn]>|INST\]))", "$1$2")
    return F.replace(plain, F.lit("\\\\"), F.lit("\\"))


def _written(turn: Column) -> Column:
    role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit("<n>"))
    return F.concat(F.lit("<s>"), role, F.lit("\n"), escaped(turn["text"]), F.lit("</s>"))


def _starts(turns: Column, budget: int) -> Column:
    """Places of the turns with which windows start: the first, and each that the window before has no room for."""
    state = F.struct(F.array(F.lit(0)).alias("starts"), F.lit(0).alias("place"), F.lit(0).cast("long").alias("before"))
    system = F.when(turns[0]["role"] == "system", turns[0]["upto"]).otherwise(0)

    def step(done: Column, turn: Column) -> Column:
        room = F.when(done["before"] == 0, budget).otherwise(F.greatest(budget - HISTORY - system, F.lit(1)))
        full = (done["place"] > F.element_at(done["starts"], -1)) & (turn["upto"] - done["before"] > room)
        return F.struct(
            F.when(full, F.concat(done["starts"], F.array(done["place"]))).otherwise(done["starts"]).alias("starts"),
            (done["place"] + 1).alias("place"),
            F.when(full, turn["upto"] - turn["tokens"]).otherwise(done["before"]).alias("before"),
        )

    return F.aggregate(turns, state, step, lambda done: done["starts"])


def chat_windows(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """``(conv_id, window, text, repeated, loss)`` from ``turns (conv_id, turn, role, text)``.

    ``repeated`` is how many turns at the window's start have come before, and
    ``loss`` has the masked stretches of the text in characters, the end
    exclusive.  A window takes at most ``budget`` tokens (words and marks)
    unless its system turn or a single own turn is too long, which stays whole.
    A null role or text counts as empty, a null conv_id is a conversation, and
    null turns come first; equal turns are ordered by role and text.  Repeated
    rows are repeated turns.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    clean = clean.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)).cast("long") + 1)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    summed = clean.withColumns({"upto": F.sum("tokens").over(order), "place": F.count("*").over(order)})
    turn = F.struct("place", "role", "text", "tokens", "upto")
    talks = summed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    talks = talks.select("conv_id", "turns", _starts(F.col("turns"), budget).alias("starts"))
    all_turns = F.col("turns")

    def cut(first: Column, window: Column) -> Column:
        """A window's repeated and own turns, cut out before windows become rows: none carries the whole conversation."""
        end = F.coalesce(F.get("starts", window + 1), F.size("turns"))
        own = F.slice(all_turns, first + 1, end - first)
        system = F.when((first > 0) & (all_turns[0]["role"] == "system"), F.slice(all_turns, 1, 1)).otherwise(F.slice(all_turns, 1, 0))
        recent = F.slice(all_turns, F.greatest(first - HISTORY_TURNS, F.lit(0)) + 1, F.least(first, F.lit(HISTORY_TURNS)))
        before = F.get(all_turns, first)["upto"] - F.get(all_turns, first)["tokens"]
        near = F.filter(recent, lambda t: (before - t["upto"] + t["tokens"] <= HISTORY) & ((t["place"] > 1) | (t["role"] != "system")))
        return F.struct(window.alias("window"), F.concat(system, near).alias("again"), own.alias("own"))

    windows = talks.select("conv_id", F.inline(F.transform("starts", cut)))

    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def step(done: Column, turn: Column) -> Column:
        after = done["at"] + F.length(_written(turn))
        stretch = F.struct((after - 4 - F.length(escaped(turn["text"]))).alias("start"), (after - 4).alias("end"))
        loss = F.when((turn["role"] == "assistant") & turn["own"], F.concat(done["loss"], F.array(stretch))).otherwise(done["loss"])
        return F.struct(after.alias("at"), loss.alias("loss"))

    def marked(turns: Column, is_own: bool) -> Column:
        return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), F.lit(is_own).alias("own")))

    shown = windows.select("conv_id", "window", F.size("again").alias("repeated"), F.concat(marked(F.col("again"), False), marked(F.col("own"), True)).alias("shown"))
    return shown.select(
        "conv_id",
        "window",
        F.array_join(F.transform("shown", _written), "").alias("text"),
        "repeated",
        F.aggregate("shown", state, step, lambda done: done["loss"]).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, from its windows alone: ``turns (role, text)`` in order, and ``targets``, the texts under the loss mask."""
    written = F.slice(F.split("text", "</s>", -1), F.col("repeated") + 1, F.size(F.split("text", "</s>", -1)) - 1 - F.col("repeated"))

    def turn(piece: Column) -> Column:
        role = F.substring(F.substring_index(piece, "\n", 1), 4, 1 << 30)
        text = F.substring(piece, F.instr(piece, "\n") + 1, 1 << 30)
        return F.struct(unescaped(F.replace(role, F.lit("<n>"), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    targets = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    parts = windows.select("conv_id", "window", F.length("text").alias("chars"), F.transform(written, turn).alias("turns"), targets.alias("targets"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets"), "formatted_chars")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: turns, characters under the loss mask and in all, and digests."""
    read = read_back(windows)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("targets", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
