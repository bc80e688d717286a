r"""Conversations as training text: one marked-up string and a loss mask for each.

The template opens a message with ``<|im_start|>role`` and a line break and closes it
with ``<|im_end|>`` and a line break. Adjacent turns of one role become one message, with
``<|im_sep|>`` between their texts. Inside a text, every ``<|`` gets a backslash between
its two characters, and one more where some stand there already, so no text can forge a
mark and :func:`unescape` restores each text exactly.

Everything is a Spark expression over one grouped row per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make a text free of ``<|``, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, segments)`` from ``turns(conv_id, turn, role, text)``.

    ``segments`` is the formatted string in pieces, ``array<struct<text, loss>>``: a
    trainer masks the loss of every piece whose ``loss`` is false. Only texts of
    ``trained_role`` have it true; marks never do.

    Turns are taken by number, those of one number by role and then text, and a null
    number comes first. A null text or role counts as empty, line breaks in a role become
    spaces, repeated rows are all kept, and rows without a ``conv_id`` form one
    conversation. Other columns are ignored; no turns give no rows.
    """
    role = F.regexp_replace(escape(F.coalesce(F.col("role").cast("string"), F.lit(""))), "[\r\n]", " ")
    turn = F.struct(F.col("turn"), role.alias("role"), escape(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def heads(all_turns: Column) -> Column:
        """Each turn with what stands before it: a separator after a turn of the same role, else a new message."""
        before = F.concat(F.array(F.lit(None).cast("string")), F.transform(all_turns, lambda t: t.role))
        return F.zip_with(
            all_turns,
            F.slice(before, 1, F.size(all_turns)),
            lambda t, last: F.struct(
                F.when(t.role == last, F.lit(SEPARATOR))
                .otherwise(F.concat(F.when(last.isNull(), "").otherwise(F.lit(END + "\n")), F.lit(START), t.role, F.lit("\n")))
                .alias("head"),
                t.role.alias("role"),
                t.text.alias("text"),
            ),
        )

    pieces = F.flatten(
        F.transform(
            heads(F.col("turns")),
            lambda t: F.array(
                F.struct(t["head"].alias("text"), F.lit(False).alias("loss")),
                F.struct(t["text"].alias("text"), (t.role == trained_role).alias("loss")),
            ),
        )
    )
    closing = F.array(F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    marked = grouped.select("conv_id", F.concat(pieces, closing).alias("segments"))
    return marked.select("conv_id", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, ``array<struct<role, text>>``, unescaped."""
    messages = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(
        F.transform(
            F.slice(messages, 2, F.greatest(F.size(messages) - 1, F.lit(0))),
            lambda m: F.transform(
                F.split(F.regexp_replace(F.substring(m, F.locate("\n", m) + 1, F.length(m)), r"<\|im_end\|>\n\z", ""), r"<\|im_sep\|>"),
                lambda text: F.struct(unescape(F.substring_index(m, "\n", 1)).alias("role"), unescape(text).alias("text")),
            ),
        )
    )


def digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the output of :func:`format_conversations`.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break for each turn)
    come from the string, ``loss_chars`` and ``loss_sha256`` (the unescaped texts under
    the loss mask, joined) from the segments.
    """
    trained = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("trained"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
