"""Chats as single training texts, with typed content, a loss mask, and a way back to the turns.

Every turn is a list of typed parts. Text goes in as it is, images, audio and documents leave a placeholder, a
reference to the attachment and the number of tokens that it will take. Markers inside a text are escaped by one
backslash after their first character, so that reading takes away exactly what writing has put in.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, REPLY_END = "<s>", "</s>"
# What stands before and after the text of a role; a reply follows the question's end marker directly.
ROLES = {"user": ("[INST] ", " [/INST]"), "system": ("[SYSTEM_PROMPT] ", " [/SYSTEM_PROMPT]"),
         "assistant": (" ", REPLY_END)}
# Any other role is named after this marker, on a line of its own.
OTHER = ("[TURN] ", " [/TURN]")
PATCH = 14
AUDIO_TOKENS_PER_SECOND = 12.5
TOKENS_PER_PAGE = 1024

PART = ("struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>")


class Attachment(NamedTuple):
    """The placeholder of a kind of part, and how many tokens a part takes in its place."""

    marker: str
    tokens: Callable[[Column], Column]


def _patches(side: Column) -> Column:
    return F.ceil(F.coalesce(side, F.lit(0)) / PATCH)


ATTACHMENTS = {
    "image": Attachment("[IMG]", lambda part: _patches(part["width"]) * _patches(part["height"])),
    "audio": Attachment("[AUDIO]", lambda part: F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND)),
    "document": Attachment("[DOCUMENT]", lambda part: F.coalesce(part["pages"], F.lit(0)).cast("long") * TOKENS_PER_PAGE),
}
# The markers without their first character, which is < or [.
_REST = (r"(/?(?:INST|SYSTEM_PROMPT|TURN)\]|/?s>|(?:" + "|".join(a.marker[1:-1] for a in ATTACHMENTS.values()) + r")\])")


def escape(text: Column) -> Column:
    """A text in which no marker is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def visit(part: Column) -> Column:
    """The text that a part leaves: its own, or the placeholder of its kind. Unknown kinds are an error."""
    seen = F.when(F.coalesce(part["kind"], F.lit("text")) == "text", escape(F.coalesce(part["text"], F.lit(""))))
    for kind, attachment in ATTACHMENTS.items():
        seen = seen.when(part["kind"] == kind, F.lit(attachment.marker))
    return seen.otherwise(F.raise_error(F.concat(F.lit("unknown kind of content: "), part["kind"])))


def tokens_of(part: Column) -> Column:
    counts = F.lit(0).cast("long")
    for kind, attachment in ATTACHMENTS.items():
        counts = F.when(part["kind"] == kind, attachment.tokens(part).cast("long")).otherwise(counts)
    return counts


def format_chats(turns: DataFrame, chat: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row for each chat: ``formatted``, ``loss_spans`` and ``attachments``.

    ``turns`` has ``role`` and ``parts``, an array of ``PART``, besides the two named columns. Turns stand in order of
    ``turn``, nulls last; turns of the same number by role and content, so that reruns agree. Repeated turns stay.
    ``loss_spans`` are the places in ``formatted``, as start and length in code points, of what the assistant says.
    ``attachments`` lists turn place, part place, kind, reference and token count of everything that is not text.
    A null role is an empty one, and line breaks in a role become spaces. Null parts and texts are empty. Chats whose id is null form one chat. No turns give
    no rows. Further columns are ignored. A chat becomes one string, and so has to fit into one.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    body = F.array_join(F.transform(parts, visit), "")
    before, after = F.concat(F.lit(OTHER[0]), escape(role), F.lit("\n")), F.lit(OTHER[1])
    for name, (opening, closing) in ROLES.items():
        before, after = F.when(role == name, F.lit(opening)).otherwise(before), F.when(role == name, F.lit(closing)).otherwise(after)
    media = F.filter(F.transform(parts, lambda part, i: F.struct(
        i.alias("part"), part["kind"].alias("kind"), part["ref"].alias("ref"), tokens_of(part).alias("tokens"))),
        lambda part: F.coalesce(part["kind"], F.lit("text")) != "text")
    written = turns.select(F.col(chat), F.col(turn).alias("_turn"), role.alias("_role"), before.alias("_before"),
                           body.alias("_body"), after.alias("_after"), media.alias("_media"))
    order = Window.partitionBy(chat).orderBy(F.col("_turn").asc_nulls_last(), "_role", "_body", F.to_json("_media"))
    placed = written.select(
        chat, F.row_number().over(order).alias("place"), F.concat("_before", "_body", "_after").alias("segment"),
        (F.lit(len(START)) + F.sum(F.length("_before") + F.length("_body") + F.length("_after")).over(order.rowsBetween(
            Window.unboundedPreceding, 0)) - F.length("_after") - F.length("_body")).alias("start"),
        F.length("_body").alias("length"), (F.col("_role") == "assistant").alias("said"), "_media")
    whole = placed.groupBy(chat).agg(F.array_sort(F.collect_list(F.struct(
        "place", "segment", "start", "length", "said", "_media"))).alias("all"))
    return whole.select(
        chat, F.concat(F.lit(START), F.array_join("all.segment", "")).alias("formatted"),
        F.transform(F.filter("all", lambda t: t["said"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
        .alias("loss_spans"),
        F.flatten(F.transform("all", lambda t: F.transform(t["_media"], lambda m: F.struct(
            t["place"].alias("turn"), m["part"].alias("part"), m["kind"].alias("kind"), m["ref"].alias("ref"),
            m["tokens"].alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as an array of ``role`` and ``text``; placeholders stay in the text."""
    closed = [(name, *markers) for name, markers in ROLES.items() if name != "assistant"] + [(None, *OTHER)]
    literal = lambda marker: marker.replace("[", r"\[").replace("]", r"\]")
    # No marker is left inside a text, so that the first end marker is the right one.
    pattern = "(?s)" + "|".join(f"{literal(a)}.*?{literal(b)}" for _, a, b in closed) + f"| .*?{REPLY_END}"

    def read(segment: Column) -> Column:
        inside = lambda a, b: F.substring(segment, F.lit(len(a) + 1), F.length(segment) - len(a) - len(b))
        other = inside(*OTHER)
        role, text = F.substring_index(other, "\n", 1), F.substring(other, F.instr(other, "\n") + 1, F.length(other))
        for name, (a, b) in ROLES.items():
            here = F.startswith(segment, F.lit(a))
            role, text = F.when(here, F.lit(name)).otherwise(role), F.when(here, inside(a, b)).otherwise(text)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    body = F.substring(formatted, F.lit(len(START) + 1), F.length(formatted))
    return F.transform(F.regexp_extract_all(body, F.lit(pattern), F.lit(0)), read)


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    return F.from_json(F.to_json(F.array(F.struct(F.lit("text").alias("kind"), text.alias("text")))), f"array<{PART}>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of chats with ``conv_id``, ``turn``, ``role`` and ``text``, read back from the formatted texts.

    ``turns_sha256`` covers role and text of each turn, a line break after either. ``loss_chars`` and
    ``loss_sha256`` cover what the loss mask leaves, unescaped.
    """
    made = format_chats(chats.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    turns = read_turns(F.col("formatted"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", (s["start"] + 1).cast("int"), s["length"]))), "")
    return made.select("conv_id", "formatted", turns.alias("turns"), masked.alias("masked")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.encode(joined, "utf-8"), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"), F.sha2(F.encode("masked", "utf-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
