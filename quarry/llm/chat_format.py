"""Conversations as training windows that fit a token budget.

Every conversation becomes one or more texts in a chat template.  A running sum
of turn tokens places each turn on a grid whose step is half the budget, which
cuts the conversation between turns, never inside one, in a single ordered pass.
A window repeats the conversation's opening system turn and a few turns of
history as context.  Only the assistant turns that are new in a window carry
loss, so each is trained on exactly once.

Texts cannot forge a turn: control strings of common chat templates are broken
by a backslash after their first character, and one that already holds
backslashes there gets one more, so removing one restores the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def word_tokens(text: Column) -> Column:
    """Words and single marks: a token estimate that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]"))


def chat_windows(
    conversations: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    history_turns: int = 2,
    tokens: Callable[[Column], Column] = word_tokens,
) -> DataFrame:
    """Training windows of (conv_id, turn, role, text) rows.

    Returns conv_id, window (ascending along the conversation), text (the
    formatted window), loss (spans of trained text as structs of start, from 1,
    and length in characters), n_context (turns repeated as context) and n_turns
    (turns that are new in this window).  ``tokens`` gives the tokens of a text;
    each turn counts four more for its marks.

    A window stays within ``max_tokens`` unless a single turn, or the system
    turn, is too long by itself; such turns are kept whole.  Turns are ordered by
    turn, then role, then text, nulls first, so repeated turns are kept in a
    fixed order.  A null text or role is empty.  A null conv_id is one
    conversation.  Other columns are ignored.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    c = F.col
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", tokens(c("text")) + 4)
    turns = turns.withColumn("head", F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n")))
    turns = turns.withColumn("shown", F.concat("head", escape(c("text")), F.lit(CLOSE)))
    turns = turns.select(
        "*",
        F.row_number().over(ordered).alias("pos"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.length("shown")).over(earlier), F.lit(0)).alias("chars_before"),
        F.first(F.when(c("role") == "system", F.struct("shown", "tokens"))).over(ordered).alias("system"),
    )
    # the system turn and the history leave this much for new turns; half of it is the grid's step
    room = F.greatest(F.lit(max_tokens - history_tokens) - F.coalesce(c("system.tokens"), F.lit(0)), F.lit(max_tokens // 8))
    step = F.floor(room / 2)
    turns = turns.withColumn("window", 2 * F.floor(c("before") / step) + F.when(c("tokens") > step, 1).otherwise(0))
    near = ordered.rowsBetween(-history_turns, -1)
    recent = F.collect_list(F.struct("pos", "before", "role", "shown")).over(near)
    opens = F.coalesce(F.lag("window").over(ordered) != c("window"), F.lit(False))
    turns = turns.withColumn("history", F.when(opens, recent))
    history = F.filter(
        "history", lambda t: (c("before") - t.before <= history_tokens) & ~((t.pos == 1) & (t.role == "system"))
    )
    context = F.concat(
        F.when(c("system").isNotNull(), F.array("system.shown")).otherwise(F.array().cast("array<string>")),
        F.transform(history, lambda t: t.shown),
    )
    turns = turns.withColumn("context", F.when(opens, context).otherwise(F.array().cast("array<string>")))
    start = c("chars_before") + F.length("head") + 1
    windows = turns.groupBy("conv_id", "window").agg(
        F.min_by("context", "pos").alias("context"),
        F.min("chars_before").alias("chars_before"),
        F.count(F.lit(1)).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("pos", "shown"))).alias("new"),
        F.array_sort(
            F.collect_list(
                F.when(c("role") == "assistant", F.struct(start.alias("start"), (F.length("shown") - F.length("head") - len(CLOSE)).alias("length")))
            )
        ).alias("loss"),
    )
    context = F.array_join("context", "")
    return windows.select(
        "conv_id",
        "window",
        F.concat(context, F.array_join(F.transform("new", lambda t: t.shown), "")).alias("text"),
        F.transform(
            "loss", lambda s: F.struct((s.start - c("chars_before") + F.length(context)).cast("int").alias("start"), s.length.alias("length"))
        ).alias("loss"),
        F.size("context").alias("n_context"),
        "n_turns",
    )


def read_turns(text: Column, n_context: Column) -> Column:
    """The new turns of a formatted window, as structs of role and text."""
    shown = F.filter(F.split(text, CLOSE.replace("|", r"\|")), lambda t: t != "")
    new = F.slice(shown, n_context + 1, F.greatest(F.size(shown) - n_context, F.lit(0)))
    return F.transform(
        new,
        lambda t: F.struct(
            F.url_decode(F.substring(F.substring_index(t, "\n", 1), F.lit(len(OPEN) + 1), F.length(t))).alias("role"),
            unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t))).alias("text"),
        ),
    )


def read_trained_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask of a formatted window, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(text, s.start, s.length))), "")


def window_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation that tells whether its windows hold all of it.

    Everything is read back from the formatted windows: n_turns and turns_sha256
    (of role, newline, text, newline per turn), loss_chars and loss_sha256 (all
    trained text, in order), and formatted_chars, the length of all windows.
    """
    turns = F.transform(read_turns(F.col("text"), F.col("n_context")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    parts = windows.select(
        "conv_id",
        "window",
        turns.alias("turns"),
        read_trained_text(F.col("text"), F.col("loss")).alias("trained"),
        F.length("text").cast("long").alias("chars"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "trained"))).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    said = F.flatten("parts.turns")
    trained = F.array_join("parts.trained", "")
    return whole.select(
        "conv_id",
        F.size(said).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def conversation_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Training windows of all stored conversations."""
    return chat_windows(read_table(spark, folder, "conversations"))
