"""Format conversations as training text from a declarative template, with a loss flag per segment.

A finite-state machine over roles checks the order of turns.  Turns stream through it in order, so
a conversation of any length needs the memory of one turn.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import stage


@dataclass(frozen=True)
class Template:
    """Marks around each turn, the roles whose texts are learned, and which role may follow which (None: the start)."""

    open: str = "<|im_start|>"
    close: str = "<|im_end|>"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(
        default_factory=lambda: {
            None: frozenset({"system", "user"}), "system": frozenset({"user"}),
            "user": frozenset({"assistant"}), "assistant": frozenset({"user"}),
        }
    )


CHAT = Template()


def escape(text: str) -> str:
    r"""Give every ``<``, backslashes, ``|`` one backslash more, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def segments(role: str, text: str, template: Template = CHAT) -> list[tuple[str, bool]]:
    """One turn as (text, counts towards the loss) pieces."""
    name = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    return [(f"{template.open}{name}\n", False), (escape(text), role in template.learned), (f"{template.close}\n", False)]


def parse_turn(formatted: str, template: Template = CHAT) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    head, _, body = formatted.removeprefix(template.open).partition("\n")
    name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head)
    return unescape(name), unescape(body.removesuffix(f"{template.close}\n"))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``in_order`` and ``segments`` (text, loss), stored.

    Turns go by ``turn`` (nulls first), ties by role and text; repeated rows stay.  Null roles and
    texts are empty.  A turn out of order is formatted all the same and marked in ``in_order``.
    """

    def run(batches):
        conv, state, position = None, None, 0
        for b in batches:
            out = []
            for c, role, text in zip(*(b.column(n).to_pylist() for n in ("conv_id", "role", "text"))):
                if c != conv or not position:
                    conv, state, position = c, None, 0
                out.append((c, position, role in template.follows.get(state, ()), [{"text": t, "loss": x} for t, x in segments(role, text, template)]))
                state, position = role, position + 1
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*out)) or [[]] * 4, types)], ["conv_id", "position", "in_order", "segments"])

    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")}
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(v.alias(k) for k, v in text.items()))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return stage(ordered.mapInArrow(run, "conv_id long, position long, in_order boolean, segments array<struct<text: string, loss: boolean>>"), "chat")


def conversation_digests(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """What a trainer reads back from formatted conversations: turns, learned text and length, as counts and digests."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def read(batches):
        conv, turns, loss, n = None, None, None, [0, 0, 0]
        order = True

        def row():
            return conv, n[0], turns.hexdigest(), n[1], loss.hexdigest(), n[2], order

        def batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [[]] * 7, types)], names)

        for b in batches:
            done = []
            for c, ok, parts in zip(*(b.column(x).to_pylist() for x in ("conv_id", "in_order", "segments"))):
                if turns is None or c != conv:
                    if turns is not None:
                        done.append(row())
                    conv, turns, loss, n, order = c, hashlib.sha256(), hashlib.sha256(), [0, 0, 0], True
                whole = "".join(p["text"] for p in parts)
                role, text = parse_turn(whole, template)
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                learned = "".join(unescape(p["text"]) for p in parts if p["loss"])
                loss.update(learned.encode("utf-8", "surrogatepass"))
                n[0], n[1], n[2], order = n[0] + 1, n[1] + len(learned), n[2] + len(whole), order and ok
            yield batch(done)
        if turns is not None:
            yield batch([row()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")
