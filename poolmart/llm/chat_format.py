"""Format conversations of typed content parts as training text, and read them back.

A turn's content is a list of parts: text, images, audio and documents. A visitor turns them
into one string in their order: text as it is, everything else as a numbered placeholder. It
also records what each placeholder refers to and how many tokens it will expand to.

Turns are framed by control marks. A text that spells such a mark is escaped, so marks in the
output are always real ones, and reading back gives the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens that one unit of an attachment expands to: an image patch, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 600}
PART = "struct<type: string, text: string, uri: string, units: int>"
FORMATTED = ("conv_id long, turn long, formatted string, loss array<struct<start: int, end: int>>, "
             "attachments array<struct<placeholder: string, type: string, uri: string, tokens: int>>, attachment_tokens long")
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ATTACHMENTS = pa.list_(pa.struct([("placeholder", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int32())]))


def escape(text: str) -> str:
    """Put a backslash into everything that reads ``<|``, whatever number it holds already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one turn; unknown kinds are attachments that expand to nothing."""

    def __init__(self) -> None:
        self.pieces: list[tuple[str, bool]] = []  # text, and whether it is a placeholder
        self.attachments: list[dict[str, Any]] = []

    def visit(self, part: dict[str, Any]) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_attachment)(part)

    def visit_text(self, part: dict[str, Any]) -> None:
        self.pieces.append((part["text"] or "", False))

    def visit_attachment(self, part: dict[str, Any]) -> None:
        kind = re.sub(r"\W", "", part["type"] or "") or "unknown"
        name = f"<|{kind}_{len(self.attachments)}|>"
        tokens = TOKENS_PER_UNIT.get(kind, 0) * (part["units"] or 0)
        self.attachments.append({"placeholder": name, "type": part["type"], "uri": part["uri"], "tokens": tokens})
        self.pieces.append((name, True))

    def content(self) -> str:
        """Text pieces escaped, neighbouring ones as a whole; placeholders as they are."""
        runs = groupby(self.pieces, key=lambda piece: piece[1])
        joined = ((is_placeholder, "".join(text for text, _ in run)) for is_placeholder, run in runs)
        return "".join(text if is_placeholder else escape(text) for is_placeholder, text in joined)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, losses, attachments = [], [], []
        for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            visitor = PartVisitor()
            for part in parts or []:
                if part:
                    visitor.visit(part)
            content = visitor.content()
            head = START + escape(role or "").replace("\\", "\\\\").replace("\n", "\\n") + "\n"
            texts.append(f"{head}{content}{END}\n")
            losses.append([{"start": len(head), "end": len(head) + len(content)}] if role == "assistant" else [])
            attachments.append(visitor.attachments)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(losses, _SPANS), pa.array(attachments, _ATTACHMENTS),
             pa.array([sum(a["tokens"] for a in x) for x in attachments], pa.int64())],
            ["conv_id", "turn", "formatted", "loss", "attachments", "attachment_tokens"])


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every turn; a conversation's text is that of its turns in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and either ``content``, a list of parts with ``type``,
    ``text``, ``uri`` and ``units``, or plain ``text``. Returns per turn the ``formatted`` text, the
    character spans in it that count for the loss (what assistants say), its attachments and
    the number of tokens they expand to. Null texts and lists are empty, a null role is an
    empty one, and repeated rows are formatted each. Each row is formatted by itself, so a
    conversation of any length is spread over tasks.
    """
    if "content" in turns.columns:
        content = F.col("content").cast(f"array<{PART}>")
    else:
        content = F.array(F.struct(F.lit("text").alias("type"), F.col("text").cast("string").alias("text"),
                                   F.lit(None).cast("string").alias("uri"), F.lit(None).cast("int").alias("units")))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        content.alias("content")).mapInArrow(_format, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn, with placeholders in their places."""
    head, content = formatted.removeprefix(START).removesuffix(f"{END}\n").split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head)
    return unescape(role), unescape(content)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; rows arrive sorted, and only running digests are kept."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, state = None, None

    def row() -> tuple:
        return current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    for batch in batches:
        done = []
        for conv, formatted, loss in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if state is None or conv != current:
                if state:
                    done.append(row())
                current, state = conv, [0, sha256(), 0, sha256(), 0]
            role, content = read_turn(formatted)
            state[0] += 1
            state[1].update(f"{role}\n{content}\n".encode())
            for span in loss:
                learnt = unescape(formatted[span["start"] : span["end"]])
                state[2] += len(learnt)
                state[3].update(learnt.encode())
            state[4] += len(formatted)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*done)) or [[]] * 6, kinds)], names)
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(row(), kinds)], names)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation, to compare it with its source.

    Returns ``conv_id``, ``n_turns``, the SHA-256 of role and content of all turns, the number of
    characters and SHA-256 of the text under the loss mask, and the length of the formatted text.
    """
    rows = formatted.select("conv_id", "formatted", "loss", "turn").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "formatted").drop("turn").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
