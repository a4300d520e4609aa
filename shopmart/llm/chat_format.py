"""Conversations as single training texts, in Spark expressions alone.

A message is a list of typed parts. A visitor per type turns each part into text: text
parts are escaped, and images, audio and documents become placeholders in their order,
with the reference and the number of tokens each will take recorded beside the text.
Messages stand between `<turn ROLE>` and `</turn>`. Inside texts and roles `&`, `<` and
`>` are written as character references, so no text can pass for a mark and every text
can be read back unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>"
LEARNED_ROLE = "assistant"

#: A message part. Sizes not used by a type are NULL.
PART = (
    "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
)

IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024

ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), ESCAPES[::-1], text)


def _visit_text(part: Column) -> Column:
    return escape(F.coalesce(part["text"], F.lit("")))


def _image_tokens(part: Column) -> Column:
    return F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)


#: Tokens that the model sees in place of each kind of attachment.
TOKENS = {
    "image": _image_tokens,
    "audio": lambda part: F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND),
    "document": lambda part: part["pages"].cast("long") * DOCUMENT_TOKENS_PER_PAGE,
}


def _visit(part: Column) -> Column:
    """The text that stands for a part. Parts of an unknown type are read as text."""
    written = _visit_text(part)
    for kind in TOKENS:
        written = F.when(part["type"] == kind, F.lit(f"<{kind}>")).otherwise(written)
    return written


def _attachment(part: Column) -> Column:
    tokens = F.lit(None).cast("long")
    for kind, count in TOKENS.items():
        tokens = F.when(part["type"] == kind, count(part)).otherwise(tokens)
    return F.struct(
        part["type"].alias("type"),
        part["ref"].alias("ref"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
    )


def text_parts(text: Column) -> Column:
    """A plain text as a message of one part."""
    part = F.struct(F.lit("text").alias("type"), text.alias("text"))
    for field in ("ref", "width", "height", "seconds", "pages"):
        part = part.withField(field, F.lit(None))
    return F.array(part).cast(f"array<{PART}>")


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask, attachments.

    messages has a row per turn: conv_id, turn, role and parts (an array of PART; see
    text_parts). Turns are ordered by turn, then role, then content; repeated rows are
    repeated turns, and NULL turns come first. A NULL role or text is empty, as are NULL
    parts. Rows with a NULL conv_id form one conversation. Other columns are ignored.

    loss_mask has one entry per turn: of its characters, how many to skip and how many to
    learn from then (0 except for the assistant's text). attachments lists type,
    reference and token count in the order of the placeholders.
    """
    head = F.concat(F.lit(OPEN), escape(F.coalesce("role", F.lit(""))), F.lit(">"))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    body = F.array_join(F.transform(parts, _visit), "")
    attached = F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS)), _attachment)
    learned = F.when(F.col("role") == LEARNED_ROLE, F.length("body")).otherwise(0)
    turn = F.struct(
        F.col("turn"),
        F.concat("head", "body", F.lit(CLOSE)).alias("written"),
        F.length("head").alias("skip"),
        learned.alias("take"),
        F.col("attached"),
    )
    return (
        messages.select(
            "conv_id",
            "turn",
            "role",
            head.alias("head"),
            body.alias("body"),
            attached.alias("attached"),
        )
        .select("conv_id", turn.alias("entry"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.col("turns.written"), "").alias("formatted"),
            F.transform("turns", lambda t: F.struct(t["skip"], t["take"])).alias("loss_mask"),
            F.flatten("turns.attached").alias("attachments"),
        )
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Formatted conversations read back: conv_id, turns (role, text, learned), formatted.

    learned is the text under the loss mask. Placeholders are left out of texts.
    """

    def plain(text: Column) -> Column:
        return unescape(F.regexp_replace(text, "<[^>]*>", ""))

    def read(written: Column, mask: Column) -> Column:
        role = F.substring_index(F.substring(written, F.lit(len(OPEN) + 1), mask["skip"]), ">", 1)
        return F.struct(
            unescape(role).alias("role"),
            plain(F.substring(written, mask["skip"] + 1, F.length(written))).alias("text"),
            plain(F.substring(written, mask["skip"] + 1, mask["take"])).alias("learned"),
        )

    written = F.split("formatted", CLOSE, -1)
    turns = F.zip_with(F.slice(written, 1, F.size(written) - 1), "loss_mask", read)
    return formatted.select("conv_id", turns.alias("turns"), "formatted")


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation, lengths and digests of what can be read back from it."""
    parts = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    learned = F.array_join(F.col("turns.learned"), "")
    return (
        read_turns(formatted)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(parts, ""), 256).alias("turns_sha256"),
            learned.alias("learned"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
