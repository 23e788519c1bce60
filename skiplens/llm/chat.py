"""Format conversations of differing layouts for training, with SQL functions only.

The nested field paths that a row fills are hashed; the hash selects the
mapping that turns the row into canonical turns of role and text.  Turns are
then written in one template::

    ### user: How are you?</turn>
    ### assistant: Well.</turn>

Control strings inside roles and texts are escaped, so the output can be parsed
back exactly.  The output comes in segments with a loss flag each; the model is
trained on the segments that carry it, which are the assistant's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_START, TURN_END = "### ", "</turn>\n"
#: Other names for the canonical roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: str | Column, text: str) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(role.alias("role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def _messages(column: str, role: str, text: str) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.transform(column, lambda m: F.struct(
        F.coalesce(names[m[role]], m[role], F.lit("")).alias("role"), F.coalesce(m[text], F.lit("")).alias("text")))


#: Field paths of each layout, and the mapping of its rows to turns.
LAYOUTS: dict[tuple[str, ...], Callable[[], Column]] = {
    ("messages[].content", "messages[].role"): lambda: _messages("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): lambda: _messages("conversations", "from", "value"),
    ("turns[].role", "turns[].text"): lambda: F.transform("turns", lambda m: F.struct(
        F.coalesce(m["role"], F.lit("")).alias("role"), F.coalesce(m["text"], F.lit("")).alias("text"))),
    ("prompt", "response"): lambda: F.array(_turn("user", "prompt"), _turn("assistant", "response")),
    ("completion", "prompt"): lambda: F.array(_turn("user", "prompt"), _turn("assistant", "completion")),
    ("prompt", "response", "system"): lambda: F.array(
        _turn("system", "system"), _turn("user", "prompt"), _turn("assistant", "response")),
    ("instruction", "output"): lambda: F.array(_turn("user", "instruction"), _turn("assistant", "output")),
    ("input", "instruction", "output"): lambda: F.array(
        F.struct(F.lit("user").alias("role"), F.concat_ws("\n\n", "instruction", "input").alias("text")),
        _turn("assistant", "output")),
}


def fingerprint(paths: tuple[str, ...]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Paths of all fields below a type, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def canonical_turns(df: DataFrame) -> DataFrame:
    """Add ``turns``: an array of role and text made from whatever layout each row fills.

    Rows of one table may differ in layout: a path counts for a row if its top
    column is not null there.  Columns that no layout uses are ignored.  A row
    whose paths match no layout gets null turns.
    """
    known = {p for layout in LAYOUTS for p in layout}
    paths = sorted(p for p in field_paths(df.schema) if p in known)
    filled = [F.when(F.col(p.split("[]")[0]).isNotNull(), F.lit(p)) for p in paths]
    found = F.sha2(F.concat_ws("\n", *filled), 256) if filled else F.lit(None).cast("string")
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout, mapping in LAYOUTS.items():
        if set(layout) <= set(paths):
            turns = F.when(found == fingerprint(layout), mapping()).otherwise(turns)
    return df.withColumn("turns", turns)


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of single turns (conv_id, turn, role, text), in order of ``turn``.

    Rows with equal ``turn`` are ordered by role and text, repeated rows stay,
    null roles and texts read as empty, and rows without conv_id form one
    conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def escape(text: Column) -> Column:
    """Double backslashes and break up control strings with single ones."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.replace(text, F.lit("##"), F.lit("#\\#"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    text = F.replace(text, F.lit("#\\#"), F.lit("##"))
    text = F.replace(text, F.lit("<\\/turn>"), F.lit("</turn>"))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_turns(df: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``segments`` (array of text and loss flag) and ``formatted``, their texts joined.

    A null or empty array of turns gives an empty text.
    """
    def segments(turn: Column) -> Column:
        # A colon inside a role gets a backslash behind it, so the first colon and space end the role.
        role = F.replace(escape(turn["role"]), F.lit(":"), F.lit(":\\"))
        return F.array(
            F.struct(F.concat(F.lit(TURN_START), role, F.lit(": ")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))

    empty = F.lit(None).cast("array<struct<text:string,loss:boolean>>")
    out = df.withColumn("segments", F.coalesce(F.flatten(F.transform("turns", segments)), F.coalesce(empty, F.array())))
    return out.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")).drop("turns")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    def turn(part: Column) -> Column:
        colon = F.instr(part, ": ")
        role = F.replace(part.substr(F.lit(len(TURN_START) + 1), colon - len(TURN_START) - 1), F.lit(":\\"), F.lit(":"))
        return F.struct(unescape(role).alias("role"), unescape(part.substr(colon + 2, F.length(part))).alias("text"))

    parts = F.split(formatted, TURN_END)
    return F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format rows of single turns: one row per conversation with conv_id, segments and formatted."""
    return format_turns(canonical_turns(gather_turns(rows)))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from their text and loss flags."""
    read = formatted.select(
        "conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
        unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
