"""Chat transcripts as training text, with a loss mask and attachments.

A turn's content is a list of typed parts. Parts are visited in order: text is escaped, and an
image, audio clip or document becomes a placeholder, with its reference, its place and the
number of tokens a model will expand it to on record. Turns are then joined into one text:

    <|im_start|>user
    What is this? <|image|><|im_end|>
    <|im_start|>assistant
    A boat.<|im_end|>

Only built-in column functions are used. Control strings inside texts are escaped by one more
backslash between ``<`` and ``|``, so no text can end its turn or open another one, and
:func:`unescape` gives back exactly what was there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
# Tokens per unit of size: an image's tiles, an audio clip's seconds, a document's pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART_SCHEMA = "array<struct<kind: string, text: string, uri: string, size: double>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def text_part(text: Column) -> Column:
    """A plain text as the content of a turn."""
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("uri"), F.lit(None).alias("size"))
    return F.array(part).cast(PART_SCHEMA)


def _joined_texts(parts: Column) -> Column:
    """``parts`` with neighbouring texts made one, so that no control string spans two of them."""

    def add(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        text = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        both = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), text_part(text))
        continues = (F.size(done) > 0) & (part["kind"] == "text") & (last["kind"] == "text")
        return F.when(continues, both).otherwise(F.concat(done, F.array(part)))

    joined = F.aggregate(parts, F.array().cast(PART_SCHEMA), add)
    return F.when(F.size(parts) > 1, joined).otherwise(parts)


def _render(part: Column) -> Column:
    text = F.coalesce(escape(part["text"]), F.lit(""))
    return F.when(part["kind"] == "text", text).otherwise(F.concat(F.lit("<|"), _name(part), F.lit("|>")))


def _name(part: Column) -> Column:
    """The placeholder's name; a part of an unknown kind is a plain attachment."""
    return F.when(part["kind"].isin(*TOKENS_PER_UNIT), part["kind"]).otherwise(F.lit("attachment"))


def _attachments(turn: Column, parts: Column, rendered: Column, tokens_per_unit: Mapping[str, int]) -> Column:
    rates = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])

    def describe(part: Column, n: Column) -> Column:
        before = F.length(F.concat_ws("", F.slice(rendered, 1, n)))
        tokens = F.ceil(F.coalesce(part["size"], F.lit(1.0)) * F.coalesce(rates[part["kind"]], F.lit(0)))
        return F.struct(
            turn.alias("turn"), part["kind"].alias("kind"), part["uri"].alias("uri"), before.alias("offset"), tokens.alias("tokens")
        )

    return F.filter(F.transform(parts, describe), lambda a: ~a["kind"].eqNullSafe(F.lit("text")))


def format_conversations(turns: DataFrame, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``content``.

    ``content`` has the type :data:`PART_SCHEMA`. Returns ``conv_id`` and

    * ``pieces``: the text in order, each piece with ``learned``, true for what the model
      learns to write (the assistant's turns without their marks),
    * ``formatted``: all pieces joined,
    * ``attachments``: turn, kind, uri, offset in the turn's text and expanded tokens,
    * ``attachment_tokens``: their sum.

    Turns are ordered by ``turn``, equal ones by role and text; repeated rows are repeated
    turns. Null roles, contents and texts are empty. Rows without a conv_id form one
    conversation. An empty table gives no rows. A conversation is one row, so it must fit in a
    task's memory.
    """
    parts = _joined_texts(F.coalesce(F.col("content"), F.array().cast(PART_SCHEMA)))
    rendered = F.transform(parts, _render)
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            role.alias("role"),
            F.concat_ws("", rendered).alias("text"),
            _attachments(F.col("turn"), parts, rendered, tokens_per_unit).alias("attachments"),
        ).alias("row"),
    )
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def marked(row: Column) -> Column:
        # The role is url-encoded, so it stays on its line whatever it holds.
        start = F.concat(F.lit(TURN_START), F.url_encode(row["role"]), F.lit("\n"))
        body = piece(row["text"], row["role"] == LEARNED_ROLE)
        return F.array(piece(start, F.lit(False)), body, piece(F.lit(TURN_END), F.lit(False)))

    return whole.select(
        "conv_id",
        F.flatten(F.transform("rows", marked)).alias("pieces"),
        F.flatten("rows.attachments").alias("attachments"),
    ).select(
        "conv_id",
        F.concat_ws("", "pieces.text").alias("formatted"),
        "pieces",
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, unescaped."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last mark

    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        role = F.url_decode(F.substring(line, len(TURN_START) + 1, 1 << 30))
        text = F.substring(part, F.length(line) + 2, F.lit(1 << 30))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the pieces."""
    learned = F.filter(pieces, lambda p: p["learned"])
    return F.concat_ws("", F.transform(learned, lambda p: unescape(p["text"])))
