"""Conversations rebuilt from event logs and rendered for training.

A log holds what happened to messages: ``delta`` appends streamed text, ``edit``
replaces a message's text, and ``regenerate`` starts it anew and discards the
messages that followed it. Events are folded in sequence order into final
messages, which are rendered with marked turns. Everything is a DataFrame
expression; no Python runs on the executors.

A turn reads ``<|turn|>role\\ntext<|end|>\\n``. Control strings inside roles and
texts are escaped, so rendered turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _swap(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    """Text without ``<|``. Every backslash left starts one of the codes that unescape reads."""
    return _swap(text, ("\\", "\\b"), ("<|", "<\\p"))


def unescape(text: Column) -> Column:
    return _swap(text, ("\\n", "\n"), ("<\\p", "<|"), ("\\b", "\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, position, role, text) of an event log.

    ``events`` has conv_id, sequence, message, event, role and text. A message
    stands where its first event does and takes the first role given. Unknown and
    null events count as deltas, null texts and roles as empty, and null ids as an
    id of their own. Events of one conversation with equal sequence are taken by
    message, event and text.
    """
    restart = F.col("event").isin("edit", "regenerate")
    of_message = Window.partitionBy("conv_id", "message")
    later = (Window.partitionBy("conv_id").orderBy(F.desc("sequence"), F.desc("message"))
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = (events.withColumn("position", F.min("sequence").over(of_message))
              .withColumn("cut", F.min(F.when(F.col("event") == "regenerate", F.col("position"))).over(later)))
    messages = placed.groupBy("conv_id", "message").agg(
        F.min("position").alias("position"),
        F.min_by("cut", "sequence").alias("cut"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("sequence"))).alias("role"),
        F.array_sort(F.collect_list(F.struct(
            "sequence", F.coalesce(restart, F.lit(False)).alias("restart"), F.coalesce("text", F.lit("")).alias("text")
        ))).alias("log"))
    start = F.array_max(F.transform("log", lambda e, i: F.when(e["restart"], i + 1).otherwise(1)))
    text = F.array_join(F.slice(F.col("log.text"), start, F.size("log")), "")
    return (messages.where("cut is null or cut >= position")
            .select("conv_id", "message", "position", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and its ``loss_spans``.

    A span gives a trained text's turn (from 0), its start within that turn and
    within the whole text, and its length, in code points of the formatted text.
    """
    head = F.concat(F.lit(TURN), _swap(escape(F.col("role")), ("\n", "\\n")), F.lit("\n"))
    body = escape(F.col("text"))
    order = Window.partitionBy("conv_id").orderBy("position", "message")
    turns = messages.select("conv_id", "position", "message", "role", head.alias("head"), body.alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END)))
    turns = turns.select(
        "conv_id", F.row_number().over(order).alias("number"), "role", "head", "body", "turn",
        (F.sum(F.length("turn")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("turn")).alias("start"))
    span = F.when(F.col("role") == TRAINED_ROLE, F.struct(
        (F.col("number") - 1).alias("turn"), F.length("head").alias("within"),
        (F.col("start") + F.length("head")).alias("start"), F.length("body").alias("length")))
    rows = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("number", "turn"))).alias("turns"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"))
    return rows.select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The rendered turns as an array of (role, text), unescaped."""
    parts = F.split(formatted, f"\\Q{END}\\E", -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def read(turn: Column) -> Column:
        at = F.instr(turn, "\n")
        role = F.substring(turn, F.lit(len(TURN) + 1), at - len(TURN) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(turn, at + 1, F.length(turn))).alias("text"))

    return F.transform(turns, read)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and in order."""
    parts = F.split(formatted, f"\\Q{END}\\E", -1)
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(F.get(parts, s["turn"]), s["within"] + 1, s["length"]))), "")


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from the rendered text."""
    read = rendered.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                           read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def rows_as_events(rows: DataFrame) -> DataFrame:
    """Stored rows (conv_id, turn, role, text) as a log with one event per row.

    Rows come by turn; those that share a turn stay apart and come by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    return rows.select("conv_id", number.alias("sequence"), number.alias("message"), F.lit("delta").alias("event"), "role", "text")


def format_conversations(rows: DataFrame) -> DataFrame:
    """Render stored conversation rows and digest what can be read back."""
    return conversation_digests(render(fold_events(rows_as_events(rows))))
