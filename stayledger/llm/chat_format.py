"""Chat formatting: turns of typed content parts become one training string.

Text, images, audio and documents are flattened in order. Text is escaped, every
attachment leaves a placeholder and is listed beside the string, and a loss mask
marks what the assistant wrote. The string can be read back into its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Angle brackets mark turns and placeholders, so texts carry them escaped.
ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]

#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

TURN_END = "</turn>"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def flatten_part(part: Column) -> Column:
    """Escaped text, or the placeholder of an attachment."""
    return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<"), escape(F.coalesce(part["kind"], F.lit("unknown"))), F.lit(">"))
    )


def attachment(part: Column) -> Column:
    """What a placeholder stands for, with the tokens it will expand to."""
    per_unit = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    tokens = F.coalesce(F.try_element_at(per_unit, part["kind"]), F.lit(0)) * F.coalesce(part["units"], F.lit(0))
    return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), tokens.cast("long").alias("tokens"))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from messages (conv_id, turn, role, parts).

    `parts` is an array of (kind, text, uri, units). Returns `formatted`;
    `loss_spans`, the character ranges (start, end exclusive) that `trained_role`
    wrote; `attachments` in placeholder order; and `attachment_tokens`. Turns are
    ordered by turn, then role and content, a null turn first. A null role or text
    counts as empty, null parts as none; other columns are ignored. A conversation
    is one string, so it is put together in one task.
    """
    turns = messages.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.array_join(F.transform("parts", flatten_part), ""), F.lit("")).alias("body"),
        F.coalesce(
            F.transform(F.filter("parts", lambda part: ~part["kind"].eqNullSafe("text")), attachment),
            F.expr("array()").cast("array<struct<kind:string,uri:string,tokens:bigint>>"),
        ).alias("attachments"),
    ).withColumn("opening", F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">")))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.to_json("attachments"))
    size = F.length("opening") + F.length("body") + len(TURN_END)
    # By rows, so that each of several equal turns ends at its own place.
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.select(
        "*", F.row_number().over(ordered).alias("place"), F.sum(size.cast("long")).over(so_far).alias("end")
    ).withColumn("end", F.col("end") - len(TURN_END))
    written = F.struct("place", F.concat("opening", "body", F.lit(TURN_END)).alias("text"), "attachments")
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return (
        placed.groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_list(written)).alias("turns"),
            F.array_sort(F.collect_list(F.when(F.col("role") == trained_role, span))).alias("loss_spans"),
        )
        .select(
            "conv_id",
            F.array_join("turns.text", "").alias("formatted"),
            "loss_spans",
            F.flatten("turns.attachments").alias("attachments"),
        )
        .withColumn(
            "attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda total, x: total + x)
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders stay as written."""
    opened = F.split(formatted, TURN_END, -1)
    return F.transform(
        F.slice(opened, F.lit(1), F.size(opened) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(F.substring(turn, len("<turn ") + 1, 2**30), ">", 1)).alias("role"),
            unescape(F.regexp_replace(turn, "^[^>]*>", "")).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """What the loss mask covers, unescaped and joined."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda span: unescape(
                F.substring(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))
            ),
        ),
        "",
    )


def text_messages(conversations: DataFrame) -> DataFrame:
    """Messages with one text part each, from rows of conv_id, turn, role and text."""
    part = F.struct(
        F.lit("text").alias("kind"),
        F.col("text").cast("string").alias("text"),
        F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("int").alias("units"),
    )
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats text conversations and digests what can be read back from the result."""
    chats = format_chats(text_messages(conversations)).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


