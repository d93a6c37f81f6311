"""Chat transcripts as training examples: one per assistant turn, trained on that reply only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """Make a text free of control strings: a backslash goes into every ``<|``.

    ``<`` and ``|`` with backslashes between get one more, so :func:`unescape_text` undoes it exactly.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """Percent-encode what could end a role's line or look like a control string."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%3C"), F.lit("<")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its transcript and the examples that it expands to.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``,
    ``formatted`` (every turn as ``<|im_start|>role``, line break, text, ``<|im_end|>``,
    line break) and ``examples``, one entry per assistant turn: the example reads the
    transcript from its beginning to ``target_end`` and trains on the text from
    ``target_start`` on, which is turn ``target_turn`` of the transcript (from 0).
    Offsets count code points from 0.  The examples of a conversation share one
    transcript, so a long conversation does not take quadratic room;
    :func:`expand_examples` spells them out.

    Turns are ordered by turn, then role and text; repeated rows stay.  Null roles and
    texts are empty, a null turn number comes first, and null ids form one conversation.
    A transcript is one value, so the turns of a conversation end up in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head, body = F.concat(F.lit(START), escape_role(role), F.lit("\n")), escape_text(text)
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        turns.select("conv_id", "turn", "role", "text", head.alias("head"), body.alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(f"{END}\n")))
        .withColumn("end", F.sum(F.length("piece")).over(so_far))
        .withColumn("index", F.count(F.lit(1)).over(so_far) - 1)
        .withColumn("target_end", F.col("end") - (len(END) + 1))
    )
    example = F.struct(
        F.col("index").alias("target_turn"),
        (F.col("target_end") - F.length("body")).alias("target_start"),
        "target_end",
    )
    return (
        placed.select("conv_id", F.struct("index", "piece", F.when(role == "assistant", example).alias("example")).alias("t"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("ts"))
        .select(
            "conv_id",
            F.array_join(F.col("ts.piece"), "").alias("formatted"),
            F.filter(F.col("ts.example"), lambda e: e.isNotNull()).alias("examples"),
        )
    )


def expand_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: ``prompt`` (all before the reply) and ``completion``, still escaped.

    Both are cut out of the transcript at the offsets of the loss mask.  Other columns
    than ``formatted`` and ``examples`` are repeated; a conversation without a reply has
    one row, in which the example is null.  Prompts take room quadratic in a
    conversation's length, if they are used.
    """
    others = [c for c in conversations.columns if c not in ("formatted", "examples")]
    return conversations.select(*others, "formatted", F.explode_outer("examples").alias("e")).select(
        *others,
        "e.target_turn",
        F.substring("formatted", F.lit(1), F.col("e.target_start").cast("int")).alias("prompt"),
        F.substring(
            "formatted",
            (F.col("e.target_start") + 1).cast("int"),
            (F.col("e.target_end") - F.col("e.target_start")).cast("int"),
        ).alias("completion"),
    )


def read_turns(formatted: str) -> Column:
    """Role and text of each turn of a transcript."""
    pieces = F.filter(F.split(formatted, START.replace("|", "\\|")), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
            unescape_text(
                p.substr(F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - F.lit(len(END) + 1))
            ).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Read the output of :func:`format_conversations` back and digest it, one row per conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` and ``loss_chars`` cover what the examples train on, one after another.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = conversations.withColumn("turns", read_turns("formatted")).select(
        "conv_id",
        "formatted",
        "examples",
        F.struct(
            F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("formatted").cast("long").alias("formatted_chars")
        ).alias("whole"),
    )
    reply = F.when(F.col("target_turn").isNotNull(), F.struct("target_turn", unescape_text(F.col("completion")).alias("text")))
    # The rows of a conversation still lie together, so this does not shuffle them again.
    trained = expand_examples(read).groupBy("conv_id").agg(F.first("whole").alias("whole"), F.sort_array(F.collect_list(reply)).alias("replies"))
    return trained.withColumn("trained", F.array_join("replies.text", "")).select(
        "conv_id",
        "whole.n_turns",
        "whole.turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "whole.formatted_chars",
        F.size("replies").cast("long").alias("n_examples"),
    )
