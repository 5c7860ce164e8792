"""Conversations as training texts of bounded length, with a loss mask.

Prefix sums of turn tokens cut a conversation into spans of whole turns.  Each span
becomes one text: the conversation's system turn, as many of the latest earlier turns as
the history allowance holds, then the span's own turns.  Only the assistant's texts among
the own turns are under the loss mask, so that nothing is learned twice.

A turn is written ``<turn>role``, a line feed, its text and ``</turn>``.  These marks are
escaped where they stand in a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
# The escape character is the picture of one, which texts hardly contain.
ESCAPE = "␛"
# What stands for each control string; the escape character's own pair comes first.
ESCAPED = {ESCAPE: ESCAPE + "e", "<turn>": ESCAPE + "o", "</turn>": ESCAPE + "c"}
# Tokens that the marks and the role of a turn take.
MARKS = 4


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    for plain, safe in ESCAPED.items():
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, safe in reversed(ESCAPED.items()):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def estimated_tokens(text: Column) -> Column:
    """About four characters make a token."""
    return F.ceil(F.length(text) / 4)


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256,
                   count_tokens=estimated_tokens) -> DataFrame:
    """One row for each text: conv_id, window, text, n_repeated, loss.

    ``turns`` needs conv_id, turn, role and text; other columns are left out.  A text holds
    at most ``budget`` tokens, unless one turn or the system turn alone is longer.  Its first
    ``n_repeated`` turns repeat earlier ones; ``loss`` lists start (from 0) and length, in
    characters, of what is to be learned.  Turns go by ``turn`` with null last, ties by role
    and text; repeated rows are turns of their own.  A null role or text is empty, and turns
    without conv_id form one conversation.  Sums run over the sorted turns of a conversation
    and only spans are gathered, so its length isn't bound by memory.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    said = F.struct("place", "role", "text")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("place", F.row_number().over(in_order))
            .withColumn("heads", (F.col("place") == 1) & (F.col("role") == "system"))
            .withColumn("tokens", (count_tokens(F.col("text")) + MARKS).cast("long"))
            .withColumn("system", F.first(F.when(F.col("heads"), F.struct("tokens", said.alias("said")))).over(so_far))
            .withColumn("tokens", F.when(F.col("heads"), 0).otherwise(F.col("tokens")))
            .withColumn("end", F.sum("tokens").over(so_far))
            .withColumn("start", F.col("end") - F.col("tokens")))
    room = F.greatest(budget - history - F.coalesce(F.col("system.tokens"), F.lit(0)), F.lit(budget // 4))
    # A turn across a multiple of the room is a span of its own, so that no span is over it.
    crosses = F.floor((F.col("end") - 1) / F.col("room")) > F.col("block")
    recent = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    rows = (rows.withColumn("room", room)
            .withColumn("block", F.floor(F.col("start") / F.col("room")))
            .withColumn("crosses", crosses)
            .withColumn("crosses", F.when(F.col("heads"), F.coalesce(F.lead("crosses").over(in_order), F.lit(False)))
                        .otherwise(F.col("crosses")))
            .withColumn("recent", F.collect_list(F.when(~F.col("heads"), said)).over(recent)))
    spans = (rows.groupBy("conv_id", "block", "crosses")
             .agg(F.sort_array(F.collect_list(said)).alias("own"),
                  F.min_by("recent", "place").alias("recent"),
                  F.first("system.said").alias("system")))
    first = F.col("own")[0].place
    repeated = F.concat(F.when(F.col("system").isNotNull() & (first > 1), F.array("system")).otherwise(F.array()),
                        F.col("recent"))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), F.replace(escape(t.role), F.lit("\n"), F.lit(ESCAPE + "n")), F.lit("\n")).alias("head"),
        escape(t.text).alias("body"), t.role.alias("role"), t.place.alias("place")))
    spot = "array<struct<start:int,length:int>>"

    def advance(state: Column, t: Column) -> Column:
        start = state.at + F.length(t.head)
        learned = (t.role == "assistant") & (t.place >= F.col("first"))
        return F.struct((start + F.length(t.body) + len(CLOSE)).alias("at"),
                        F.when(learned, F.concat(state.loss, F.array(F.struct(
                            start.alias("start"), F.length(t.body).alias("length")))))
                        .otherwise(state.loss).cast(spot).alias("loss"))

    return (spans.withColumn("first", first).withColumn("repeated", repeated)
            .withColumn("turns", F.concat("repeated", "own")).withColumn("turns", written)
            .select("conv_id", F.col("first").alias("window"),
                    F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(CLOSE))), "").alias("text"),
                    F.size("repeated").alias("n_repeated"),
                    F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().cast(spot).alias("loss")),
                                advance).loss.alias("loss")))


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations that ``format_windows`` wrote, without what it repeated: conv_id,
    turns (role and text in order), learned (texts under the mask in order), n_chars."""
    parts = F.split("text", F.lit(CLOSE), -1)
    turn = lambda p: F.struct(
        unescape(F.replace(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1),
                           F.lit(ESCAPE + "n"), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text"))
    own = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s.start + 1, s.length)))
    back = windows.select("conv_id", F.struct("window", F.transform(own, turn).alias("turns"),
                                              learned.alias("learned")).alias("w"),
                          F.length("text").alias("n_chars"))
    return (back.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("n_chars").alias("n_chars"))
            .select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learned").alias("learned"), "n_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from the formatted texts.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (the texts under the loss mask, joined), formatted_chars.
    """
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_windows(format_windows(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.col("n_chars").cast("long").alias("formatted_chars"))
