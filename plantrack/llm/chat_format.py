"""Conversations as single training texts, with attachments and a loss mask.

A turn is a list of typed parts. A visitor turns each into text: text parts are escaped, an
image, audio clip or document becomes a placeholder that the model's input pipeline expands
later. What a placeholder stands for, and how many tokens it will take, is recorded beside
the text, in order.

    <|im_start|>user
    What is this? <|image|><|im_end|>
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings with a meaning in this or another common chat template; texts never hold them plain.
CONTROL = [START, END, "<|image|>", "<|audio|>", "<|document|>", "<|file|>", "<|endoftext|>", "<s>", "</s>",
           "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
PART = "kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int"
PARTS = f"array<struct<{PART}>>"
FORMATTED = (
    "formatted string, loss array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<kind: string, reference: string, start: bigint, tokens: bigint>>, attachment_tokens bigint"
)

_PLAIN = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL))
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROL))
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash after the first character of control strings, also of escaped ones."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def _role(role: str | None) -> str:
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class PartVisitor:
    """Writes a conversation's parts one after the other and notes its attachments."""

    def __init__(self, patch: int = 28, tokens_a_second: float = 25, tokens_a_page: int = 800):
        self.patch, self.tokens_a_second, self.tokens_a_page = patch, tokens_a_second, tokens_a_page
        self.pieces: list[str] = []
        self.length = 0
        self.attachments: list[dict] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit(self, part: dict) -> None:
        visit: Callable = getattr(self, f"visit_{part['kind']}", self.visit_file)
        visit(part)

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        sides = (math.ceil((part[side] or 0) / self.patch) for side in ("width", "height"))
        self._attach(part, "image", math.prod(sides))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, "audio", math.ceil((part["seconds"] or 0) * self.tokens_a_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, "document", (part["pages"] or 0) * self.tokens_a_page)

    def visit_file(self, part: dict) -> None:
        self._attach(part, "file", 0)

    def _attach(self, part: dict, name: str, tokens: int) -> None:
        self.attachments.append(
            {"kind": part["kind"], "reference": part["reference"], "start": self.length, "tokens": tokens}
        )
        self.write(f"<|{name}|>")


def format_turns(turns: list[dict]) -> dict:
    """One conversation's text, the stretches to learn from, and its attachments."""
    visitor, loss = PartVisitor(), []
    for turn in turns:
        visitor.write(f"{START}{_role(turn['role'])}\n")
        start = visitor.length
        for part in turn["parts"] or []:
            if part:
                visitor.visit(part)
        if turn["role"] == "assistant":
            loss.append({"start": start, "end": visitor.length})
        visitor.write(f"{END}\n")
    return {
        "formatted": "".join(visitor.pieces), "loss": loss, "attachments": visitor.attachments,
        "attachment_tokens": sum(a["tokens"] for a in visitor.attachments),
    }


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn of a formatted conversation; placeholders stay in the text."""
    return [(_plain_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def text_part(text: Column) -> Column:
    """A turn's parts when it is text alone."""
    fields = [x.split(": ") for x in PART.split(", ")]
    known = {"kind": F.lit("text"), "text": text}
    return F.array(F.struct(*(known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields)))


def format_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and the columns of :func:`format_turns`.

    ``turns`` has a row per turn with ``turn``, ``role`` and ``parts`` (of type ``PARTS``).
    Turns stand in the order of ``turn``, null first, and equal ones by role and parts. Null
    roles, texts and parts count as empty; parts of an unknown kind are files of no tokens.
    Rows without an id make one conversation. ``loss`` covers what assistants say, by
    character positions.
    """
    grouped = turns.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns")
    )
    schema = f"`{id_col}` {dict(turns.dtypes)[id_col]}, {FORMATTED}"

    def write(batches):
        for batch in batches:
            rows = [format_turns(t) for t in batch.column(1).to_pylist()]
            columns = [pa.array([r[c] for r in rows], kind) for c, kind in _COLUMNS.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *_COLUMNS])

    return grouped.mapInArrow(write, schema)


_COLUMNS = {
    "formatted": pa.string(),
    "loss": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
    "attachments": pa.list_(pa.struct(
        [("kind", pa.string()), ("reference", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())]
    )),
    "attachment_tokens": pa.int64(),
}


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (a row per turn with its ``text``) and read the result back.

    Per conversation: its turns and what its loss mask covers, both unescaped, as digests.
    """
    formatted = format_conversations(
        conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    )

    def read(batches):
        for batch in batches:
            turns, learned = [], []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns.append([f"{role}\n{said}\n" for role, said in read_turns(text)])
                learned.append("".join(unescape(text[s["start"] : s["end"]]) for s in loss))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, pa.list_(pa.string())), pa.array(learned), pa.array(map(len, batch.column(1).to_pylist()), pa.int64())],
                ["conv_id", "turns", "learned", "formatted_chars"],
            )

    kind = dict(conversations.dtypes)["conv_id"]
    back = formatted.mapInArrow(read, f"conv_id {kind}, turns array<string>, learned string, formatted_chars bigint")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", "turns"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
