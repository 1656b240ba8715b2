"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, image, audio or document. A visitor flattens them, in
order, into one string: texts are escaped, attachments become numbered placeholders, and for each the
visitor records what it refers to and how many tokens a model will expand it to. Turns are marked by
control strings. No text can hold one, because escaping puts a backslash into every ``<|``; reading
the output back undoes that exactly. The loss mask covers what assistants say and nothing else.

Spark gathers a conversation's turns into one row, in order; a conversation must fit in a task, as
its formatted text does. Defined results: NULL texts and roles count as empty. Turns with equal
numbers are ordered by role, then content; NULL numbers come first. Repeated rows are repeated turns.
Parts of an unknown type become ``file`` placeholders of no tokens. NULL ids are one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,uri:string,units:int>>"

# Tokens that a unit of an attachment expands to: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}

TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
ATTACHED = pa.list_(pa.struct([("number", pa.int32()), ("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())]))
FORMATTED = pa.struct([("formatted", pa.string()), ("loss", SPANS), ("attachments", ATTACHED)])
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str | None) -> str:
    """``text`` without any ``<|``, also where it is put behind a ``<``."""
    return re.sub(r"(^|<)\|", r"\1\\|", (text or "").replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


class Flattener:
    """Visits the parts of one conversation and collects its attachments."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        kind = part["type"] or "text"
        return escape(part["text"]) if kind == "text" else self.attach(kind, part)

    def attach(self, kind: str, part: dict) -> str:
        tokens = UNIT_TOKENS.get(kind, 0) * (1 if part["units"] is None else max(0, part["units"]))
        number = len(self.attachments) + 1
        kind = kind if kind in UNIT_TOKENS else "file"
        self.attachments.append({"number": number, "type": kind, "uri": part["uri"], "tokens": tokens})
        return f"<|{kind} {number}|>"


def format_conversation(turns: list[dict]) -> dict:
    """The formatted text of ``turns``, the spans under the loss mask, and the attachments."""
    visitor, pieces, loss, at = Flattener(), [], [], 0
    for turn in turns:
        head = f"<|role|>{escape(turn['role'])}<|text|>"
        body = "".join(visitor.visit(p) for p in turn["content"] or [] if p)
        if turn["role"] == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + len("<|end|>\n")
    return {"formatted": "".join(pieces), "loss": loss, "attachments": visitor.attachments}


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a turn's content."""
    nothing = F.lit(None).cast("string")
    part = F.struct(
        F.lit("text").alias("type"), text.alias("text"), nothing.alias("uri"), F.lit(None).cast("int").alias("units")
    )
    return F.array(part).cast(PARTS)


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", content: str = "content") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss`` (start and end of each span, in code
    points) and ``attachments`` (number, type, uri, tokens).

    ``turns`` has a row per turn with its number, ``role`` and ``content`` (see ``PARTS``).
    """

    @F.arrow_udf(
        "struct<formatted:string,loss:array<struct<start:int,end:int>>,"
        "attachments:array<struct<number:int,type:string,uri:string,tokens:long>>>"
    )
    def formatted(rows: pa.Array) -> pa.Array:
        return pa.array([format_conversation(r.as_py()) for r in rows], FORMATTED)

    row = F.struct(F.col(f"`{turn}`").alias("turn"), F.col("role"), F.col(f"`{content}`").alias("content"))
    gathered = turns.groupBy(F.col(f"`{conversation}`").alias("id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return gathered.select("id", formatted("turns").alias("f")).select(F.col("id").alias(conversation), "f.*")


def read_back(chats: DataFrame) -> DataFrame:
    """``chats`` with what its ``formatted`` text says: ``turns`` (role, text) and ``loss_text``, unescaped."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def turns(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = (TURN.findall(t.as_py() or "") for t in batch)
            yield pa.array([[{"role": unescape(r), "text": unescape(x)} for r, x in f] for f in found], TURNS)

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(["".join(unescape(t[s["start"] : s["end"]]) for s in loss) for t, loss in pairs], pa.string())

    return chats.withColumn("turns", turns("formatted")).withColumn("loss_text", masked("formatted", "loss"))
