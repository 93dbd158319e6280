"""Conversations as training text, with typed content.

A turn's content is a list of parts: text, images, audio and documents. Each part is visited
in order. Text is written out; anything else leaves a placeholder, and a record says what
belongs there and how many tokens it expands to. Control strings mark the turns. Where a text
itself contains something that looks like one, it is escaped, and ``unescape`` restores it
exactly.

All of it consists of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgepanel.llm.tables import let

START, BODY, END = "<|turn|>", "<|says|>", "<|end|>"
MARK = "⁠"  # word joiner; one more of it between "<" and "|" for each escape
PART = "struct<kind:string,text:string,ref:string,units:double>"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 800.0}
OTHER_KIND = "file"  # placeholder of all other kinds; their records keep the kind


def escape(text: Column) -> Column:
    """``text`` without any control string: "<" and "|" never stand side by side."""
    return F.regexp_replace(text, f"<({MARK}*)\\|", f"<$1{MARK}|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, f"<({MARK}*){MARK}\\|", "<$1|")


def text_part(text: Column) -> Column:
    """A content list with one part of text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("ref"), none.cast("double").alias("units")))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _placeholder(part: Column) -> Column:
    """What stands for a part that isn't text; kinds not listed share one, so none can pass for a control string."""
    return F.concat(F.lit("<|"), F.when(part["kind"].isin(*TOKENS_PER_UNIT), part["kind"]).otherwise(OTHER_KIND), F.lit("|>"))


def flatten_parts(parts: Column) -> Column:
    """The parts of a turn in order: texts escaped, all others as placeholders.

    Texts that follow each other are escaped as one, since a control string could be spread
    over them.
    """

    def joined(own: Column) -> Column:
        size = F.size(own)
        others = F.filter(F.transform(own, lambda p, i: F.when(~_is_text(p), i)), lambda i: i.isNotNull())
        return let(F.concat(F.array(F.lit(-1)), others, F.array(size)), lambda stops: F.array_join(F.transform(
            F.slice(stops, 2, F.size(stops) - 1),
            lambda stop, k: F.concat(
                escape(F.array_join(F.transform(F.slice(own, stops[k] + 2, stop - stops[k] - 1), lambda p: F.coalesce(p["text"], F.lit(""))), "")),
                F.when(stop < size, _placeholder(F.get(own, stop))).otherwise(""),
            ),
        ), ""))

    return let(F.coalesce(parts, F.array().cast(f"array<{PART}>")), joined)


def attachments_of(parts: Column, turn: Column) -> Column:
    """Kind, reference and expanded tokens of each part of a turn that isn't text."""
    rate = F.lit(1.0)
    others = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: ~_is_text(p))

    def record(p: Column) -> Column:
        each = rate
        for kind, tokens in TOKENS_PER_UNIT.items():
            each = F.when(p["kind"] == kind, tokens).otherwise(each)
        return F.struct(turn.alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), F.ceil(F.coalesce(p["units"], F.lit(1.0)) * each).alias("tokens"))

    return F.transform(others, record)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id: ``formatted``, ``loss_spans``, ``attachments`` and counts.

    ``turns`` has conv_id, turn, role and parts (see ``PART``). Rows are ordered by turn, ties
    by role and content, and repeated rows are repeated turns. A null role or text is empty,
    and rows without a conv_id form one conversation. ``loss_spans`` gives start and length,
    in characters of ``formatted``, of what ``trained_role`` says. Other columns of ``turns``
    are left out.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), escape(role), F.lit(BODY))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), head.alias("head"), flatten_parts(F.col("parts")).alias("body"),
        attachments_of(F.col("parts"), F.col("turn")).alias("files"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    length = F.length("head") + F.length("body") + len(END)
    placed = rows.withColumns({
        "place": F.row_number().over(order),
        "begin": F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END),
    })
    turn = F.struct("place", "role", F.concat("head", "body", F.lit(END)).alias("shown"), "begin", F.length("body").alias("length"), "files")
    said = F.filter("turns", lambda t: t["role"] == trained_role)
    return (
        placed.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("formatted"),
            F.transform(said, lambda t: F.struct(t["begin"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
            F.flatten(F.transform("turns", lambda t: t["files"])).alias("attachments"),
        )
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda a, x: a + x["tokens"]))
    )


def read_turns(formatted: Column) -> Column:
    """Roles and texts, as written before formatting, of a formatted conversation."""
    pieces = F.slice(F.split(formatted, "<\\|turn\\|>"), 2, 2**31 - 2)
    field = lambda x, k: unescape(F.split(x, "<\\|(?:says|end)\\|>")[k])
    return F.transform(pieces, lambda x: F.struct(field(x, 0).alias("role"), field(x, 1).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    cut = lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))
    return F.array_join(F.transform(spans, cut), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests.

    ``conversations`` has conv_id, turn, role and text. Comparing the digests with those of
    the original turns shows that formatting has lost nothing.
    """
    formatted = format_conversations(conversations.withColumn("parts", text_part(F.col("text"))))
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.withColumn("__loss", loss_text(F.col("formatted"), F.col("loss_spans"))).select(
        "conv_id", "n_turns", F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("__loss").cast("long").alias("loss_chars"), F.sha2("__loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens",
    )
