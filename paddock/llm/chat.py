"""Chat transcripts as training windows with a loss mask, by DataFrame functions only.

A turn is written as ``<|role|>text</s>``. Control strings that occur inside a
role or text get a backslash after their first character, which reading back
removes, so no text can forge or end a turn.

Long conversations are cut into windows at turn limits: a turn opens a new window
when it no longer fits the last one. Each later window first repeats the system turn
and the last turns before it, as far as there is room; repeated turns are context and
never count for the loss, so every assistant text is learnt once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
# Token estimate of a turn: UTF-8 bytes by this, and the tokens of its marks.
BYTES_PER_TOKEN = 4
MARK_TOKENS = 4

TURN_END = "</s>"
# Control strings of this template and of other common ones, split after their first character. What
# follows is only looked at, so control strings that overlap are each found.
_FOLLOWS = r"(?=\||/?s>|/?INST\]|>)"
_CONTROL = r"([<\[|])(\\*)" + _FOLLOWS
_ESCAPED = r"([<\[|])\\(\\*)" + _FOLLOWS


def escaped(text: Column) -> Column:
    """The text with every control string made harmless; ``unescaped`` is its exact inverse."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _between_marks(change: Callable[[Column], Column], role: Column) -> Column:
    """A role changed as it stands between the marks around it, which may form control strings with it."""
    whole = change(F.concat(F.lit("|"), role, F.lit("|")))
    return F.substring(whole, F.lit(2), F.length(whole) - 2)


def _window_openings(placed: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """``(conv_id, place)`` of the turns that open a window.

    Later windows keep room for the system turn and the repeated turns.
    """
    is_system = (F.col("role") == "system") & (F.col("systems") == 1)
    sizes = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "tokens"))).alias("turns"),
        F.coalesce(F.max(F.when(is_system, F.col("tokens"))), F.lit(0)).alias("system"))
    start = F.struct(F.lit(0).cast("long").alias("used"), F.array().cast("array<bigint>").alias("opens"))

    def add(a: Column, t: Column) -> Column:
        room = F.when(F.size(a["opens"]) == 1, F.lit(window_tokens)).otherwise(
            F.lit(window_tokens - history_tokens) - F.col("system"))
        fits = (F.size(a["opens"]) > 0) & (a["used"] + t["tokens"] <= room)
        return F.struct(F.when(fits, a["used"] + t["tokens"]).otherwise(t["tokens"]).alias("used"),
                        F.when(fits, a["opens"]).otherwise(F.concat(a["opens"], F.array(t["place"]))).alias("opens"))

    return sizes.select("conv_id", F.explode(F.aggregate("turns", start, add, lambda a: a["opens"])).alias("place"))


def training_windows(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS,
                     history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """``(conv_id, window, formatted, new_from, loss)``: one row per training window.

    ``new_from`` is the character at which repeated context ends; ``loss`` lists the
    ``start`` and ``end`` of the assistant texts to learn. Rows are turns in the order of
    ``turn`` (ties by role, then text; repeated rows are turns of their own). Null roles
    and texts count as empty, and a null ``conv_id`` is a conversation like any other.
    No window exceeds ``window_tokens``, context included, but that of a turn which is longer
    by itself: turns are never cut, so it fills a window alone. Other columns are ignored.
    """
    order = ["turn", "role", "text"]
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    talk = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    tokens = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN) + MARK_TOKENS
    placed = (turns.withColumn("tokens", tokens)
              .withColumn("until", F.sum("tokens").over(talk))
              .withColumn("place", F.count(F.lit(1)).over(talk))
              .withColumn("systems", F.sum((F.col("role") == "system").cast("int")).over(talk)))
    opens = _window_openings(placed, window_tokens, history_tokens)
    same = F.col("p.conv_id").eqNullSafe(F.col("o.conv_id")) & (F.col("p.place") == F.col("o.place"))
    ranked = (placed.alias("p").join(opens.alias("o"), same, "left")
              .select("p.*", F.col("o.place").isNotNull().cast("int").alias("opens"))
              .withColumn("window", F.sum("opens").over(
                  Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))))
    whole = Window.partitionBy("conv_id")
    ends = ranked.withColumn("last", F.max("window").over(whole)).withColumn(
        "window_until", F.max("until").over(Window.partitionBy("conv_id", "window")))
    is_system = (F.col("role") == "system") & (F.col("systems") == 1)
    is_history = F.col("window_until") - F.col("until") + F.col("tokens") <= history_tokens
    shown = ends.withColumn("shown", F.explode(
        F.when(is_system, F.sequence("window", "last"))
        .when(is_history & (F.col("window") < F.col("last")), F.array(F.col("window"), F.col("window") + 1))
        .otherwise(F.array("window"))))
    # Context that the new turns leave no room for is not repeated.
    filled = Window.partitionBy("conv_id", "shown")
    is_new = F.col("shown") == F.col("window")
    shown = (shown.withColumn("new_tokens", F.sum(F.when(is_new, F.col("tokens"))).over(filled))
             .withColumn("system_fits", is_system & ~is_new & (F.col("new_tokens") + F.col("tokens") <= window_tokens))
             .withColumn("system_tokens", F.coalesce(F.max(F.when(F.col("system_fits"), F.col("tokens"))).over(filled), F.lit(0)))
             .filter(is_new | F.col("system_fits") | (~is_system & (
                 F.col("new_tokens") + F.col("system_tokens") + F.col("window_until") - F.col("until") + F.col("tokens")
                 <= window_tokens))))
    opening = F.concat(F.lit("<|"), _between_marks(escaped, F.col("role")), F.lit("|>"))
    written = (shown.withColumn("new", F.col("shown") == F.col("window"))
               .withColumn("opening", opening).withColumn("body", escaped(F.col("text")))
               .withColumn("piece", F.concat("opening", "body", F.lit(TURN_END))))
    inside = Window.partitionBy("conv_id", "shown").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    at = written.withColumn("end", F.sum(F.length("piece").cast("long")).over(inside))
    text_end = F.col("end") - len(TURN_END)
    mask = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(
        (text_end - F.length("body")).alias("start"), text_end.alias("end")))
    return (at.groupBy("conv_id", F.col("shown").alias("window"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
                 F.coalesce(F.max(F.when(~F.col("new"), F.col("end"))), F.lit(0).cast("long")).alias("new_from"),
                 F.array_sort(F.collect_list(mask)).alias("loss"))
            .select("conv_id", "window", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "new_from", "loss"))


def read_turns(formatted: Column, new_from: Column) -> Column:
    """The new turns of a window, read back from its text as an array of ``role`` and ``text``."""
    fresh = F.substring(formatted, (new_from + 1).cast("int"), F.length(formatted))
    pieces = F.split(fresh, TURN_END, -1)

    def turn(piece: Column) -> Column:
        size = F.instr(piece, F.lit("|>"))
        return F.struct(_between_marks(unescaped, F.substring(piece, F.lit(3), size - 3)).alias("role"),
                        unescaped(F.substring(piece, size + 2, F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learnt_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped and joined without anything between them."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def window_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation that proves its windows: turns and learnt text read back, with digests."""
    read = windows.select("conv_id", "window", F.length("formatted").alias("size"),
                          read_turns(F.col("formatted"), F.col("new_from")).alias("turns"),
                          learnt_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    joined = (read.select("conv_id", "size", F.struct("window", said.alias("said"), "learnt").alias("part"),
                          F.size("turns").alias("n_turns"))
              .groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum("size").alias("formatted_chars"),
                                      F.array_sort(F.collect_list("part")).alias("parts")))
    learnt = F.array_join(F.col("parts.learnt"), "")
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join(F.col("parts.said"), ""), 256).alias("turns_sha256"),
                         F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                         "formatted_chars")
