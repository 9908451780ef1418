"""Format conversations as training texts that fit a token budget.

Running totals of the turns' tokens cut a conversation into windows of whole
turns.  Later windows start with the conversation's system turn and the last
turns of the window before, so that they can be understood alone.  Only an
assistant's text is learned from, and only in the one window that owns it:
repeated turns are masked.

A turn reads ``<s>role``, a line feed, its text, ``</s>`` and a line feed.
Strings that chat templates use as marks get a backslash inside, in roles and
texts alike, which ``unescape`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Marks of chat templates: ``<s>``, ``[INST]``, ``<<SYS>>`` and their closing forms, split after the first character.
_MARK = r"(/?s>|/?INST\]|</?SYS>>)"
#: A word, or a character that is neither part of a word nor white space.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
#: Tokens that the marks and the role of a turn take.
TURN_TOKENS = 4


def escape(text: Column) -> Column:
    """``text`` without marks: each has one backslash more after its first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, "$1$2$3")


def chat_windows(turns: DataFrame, max_tokens: int = 2048, history_tokens: int = 256, stretch_turns: int = 4096) -> DataFrame:
    """One row per window: ``conv_id``, ``stretch``, ``window``, ``tokens``, ``text`` and ``turns``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken by ``turn``, null first, ties by role and
    text; repeated rows stay.  Null roles and texts are empty, a null
    ``conv_id`` is a conversation of its own.

    ``stretch`` and ``window`` give the windows' order.  ``turns`` lists each
    turn of the window: ``at``, where it starts in ``text`` (characters from 0),
    ``role_chars``, ``text_chars``, ``own`` (false: repeated from before) and
    ``loss`` (learn from its text).

    A window holds ``max_tokens`` at most, unless one turn or a system turn of
    over half that size is longer alone; no text is cut.  Conversations are worked
    on in stretches of ``stretch_turns`` turn numbers, so a very long one
    spreads over many tasks; a stretch starts without history, and in turns
    without a ``conv_id`` also without a system turn of an earlier stretch.
    """
    system = F.col("role") == "system"
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + TURN_TOKENS)
            .withColumn("stretch", F.greatest(F.coalesce(F.floor(F.col("turn") / stretch_turns), F.lit(0)), F.lit(0))))
    own_system = F.min(F.when(system, F.struct("turn", "role", "text", "tokens")))
    # Later stretches don't see the system turn: the few conversations with such stretches pass theirs on.
    long_ones = (rows.filter(system | (F.col("stretch") > 0)).groupBy("conv_id").agg(F.max("stretch").alias("last"), own_system.alias("passed_on"))
                 .filter("last > 0").select(F.col("conv_id").alias("long_id"), "passed_on"))
    stretch = Window.partitionBy("conv_id", "stretch")
    upto = (stretch.orderBy(F.col("turn").asc_nulls_first(), "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = (rows.join(long_ones, F.col("conv_id") == F.col("long_id"), "left")
              .withColumn("start", F.sum("tokens").over(upto) - F.col("tokens"))
              .withColumn("total", F.sum("tokens").over(stretch))
              .withColumn("opening", F.coalesce("passed_on", own_system.over(stretch))))
    # A window takes the turns that start in one cell.  The last of them may lead over the window's room: then it stands alone.
    room = F.greatest(F.lit(max_tokens - history_tokens) - F.coalesce("opening.tokens", F.lit(0)), F.lit(max_tokens // 4))
    cell = F.floor(F.col("start") / F.col("step"))
    alone = F.col("start") + F.col("tokens") > cell * F.col("step") + F.col("room")
    spans = (totals.withColumn("room", room).withColumn("step", F.floor(F.col("room") * 3 / 4))
             .withColumn("span", 2 * cell + alone.cast("int")))
    span = Window.partitionBy("conv_id", "stretch", "span")
    spans = spans.withColumn("window", F.min("start").over(span)).withColumn("next", F.max(F.col("start") + F.col("tokens")).over(span))

    this = F.struct("turn", "role", "text", "tokens")
    is_opening = F.coalesce(this == F.col("opening"), F.lit(False))
    piece = lambda window, order, turn, own: F.struct(
        window.alias("window"), order.cast("long").alias("order"), turn["role"].alias("role"), turn["text"].alias("text"),
        turn["tokens"].alias("tokens"), F.lit(own).alias("own"))
    recent = (F.col("next") < F.col("total")) & (F.col("next") - F.col("start") <= history_tokens) & ~is_opening
    later = (F.col("start") == F.col("window")) & F.coalesce(this > F.col("opening"), F.lit(False)) & ~is_opening
    pieces = F.array(piece(F.col("window"), F.col("start"), this, True),
                     F.when(recent, piece(F.col("next"), F.col("start"), this, False)),
                     F.when(later, piece(F.col("window"), F.lit(-1), F.col("opening"), False)))
    placed = (spans.select("conv_id", "stretch", F.explode(F.filter(pieces, lambda p: p.isNotNull())).alias("p"))
              .select("conv_id", "stretch", "p.*").withColumn("role_text", escape(F.col("role"))).withColumn("body", escape(F.col("text")))
              .withColumn("formatted", F.concat(F.lit("<s>"), "role_text", F.lit("\n"), "body", F.lit("</s>\n"))))
    before = (Window.partitionBy("conv_id", "stretch", "window").orderBy("order")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    size = F.length("formatted")
    listed = F.struct("order", (F.sum(size).over(before) - size).alias("at"), F.length("role_text").alias("role_chars"),
                      F.length("body").alias("text_chars"), "own", (F.col("own") & (F.col("role") == "assistant")).alias("loss"),
                      "formatted")
    return (placed.select("conv_id", "stretch", "window", "tokens", listed.alias("t"))
            .groupBy("conv_id", "stretch", "window").agg(F.sum("tokens").alias("tokens"), F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", "stretch", "window", "tokens", F.array_join("t.formatted", "").alias("text"),
                    F.transform("t", lambda t: t.dropFields("order", "formatted")).alias("turns")))


def turn_texts(windows: DataFrame, wanted: str) -> Column:
    """Read ``text`` back: role and text, each unescaped, of the turns whose flag ``wanted`` (``own`` or ``loss``) is set."""
    role_at = lambda t: t["at"] + 4  # after the opening mark, counted from 1
    return F.transform(F.filter(windows["turns"], lambda t: t[wanted]), lambda t: F.struct(
        unescape(F.substring(windows["text"], role_at(t), t["role_chars"])).alias("role"),
        unescape(F.substring(windows["text"], role_at(t) + t["role_chars"] + 1, t["text_chars"])).alias("text")))


def window_report(turns: DataFrame, **options) -> DataFrame:
    """One row per conversation, read back from its windows.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text, line feed for
    each turn), ``loss_chars`` and ``loss_sha256`` of the text to learn from,
    ``formatted_chars`` of all windows and ``n_windows``.

    A digest needs its whole conversation in one place.  The turns are
    therefore dealt out by conversation at once, and nothing is shuffled again.
    """
    windows = chat_windows(turns.repartition("conv_id"), **options)
    read = windows.select(
        "conv_id", F.length("text").alias("chars"),
        F.struct("stretch", "window", turn_texts(windows, "own").alias("own"),
                 F.array_join(turn_texts(windows, "loss")["text"], "").alias("loss")).alias("w"))
    parts = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"),
                                        F.count(F.lit(1)).alias("n_windows"))
    own = F.flatten("w.own")
    lines = F.transform(own, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("w.loss", "")
    return parts.select("conv_id", F.size(own).cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars", "n_windows")
