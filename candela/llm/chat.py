"""Format conversations with any chat template and find each turn in the output.

A template is a black box: a function from (role, text) pairs to a string.  Each
prefix of a conversation is rendered, and what a turn adds to the output is its
span.  A template that changes what it wrote for earlier turns is reported, and
the turns from the first such change on have no spans.  Rendering a turn with
two different letters in place of its text shows where the text itself stands.

Turns follow their numbers, null ones last, and equal numbers the role and text.
Null roles and texts count as empty.  A conversation is one training example:
it fits a task, and rendering its prefixes takes time with the square of its turns.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Render = Callable[[list[Turn]], str]
SPANS = "array<struct<role:string,start:int,stop:int,text_start:int,text_stop:int>>"


def escape(text: str) -> str:
    """Break up control strings: ``<|`` gets a backslash inside, and so do escaped ones."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """A template that puts each turn between control strings, with its role on a line above it."""
    role = lambda r: escape(r).replace("\\", "\\\\").replace("\n", "\\n")
    return "".join(f"<|im_start|>{role(r)}\n{escape(t)}<|im_end|>\n" for r, t in turns)


def parse_marked_turns(text: str) -> list[Turn]:
    """The turns that :func:`marked_turns` wrote."""
    role = lambda r: unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], r))
    return [(role(r), unescape(t)) for r, t in re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)]


def turn_spans(turns: list[Turn], render: Render) -> tuple[str, list[dict], int | None]:
    """The output, each turn's place in it, and the first turn (from 0) that rewrote history."""
    before, spans, rewrites = render([]), [], None
    for k, (role, _) in enumerate(turns):
        now = render(turns[:k + 1])
        if rewrites is None and not now.startswith(before):
            rewrites = k
            changed = len(os.path.commonprefix([before, now]))
            spans = [s if s["stop"] <= changed else {"role": s["role"]} for s in spans]
        if rewrites is None:
            one, two = (render([*turns[:k], (role, letter)]) for letter in "ab")
            head = next((i for i in range(len(before), min(len(one), len(two))) if one[i] != two[i]), None)
            tail = 0 if head is None else len(one) - head - 1
            found = head is not None and one[head + 1:] == two[head + 1:] and now[:head] == one[:head] and now[len(now) - tail:] == one[head + 1:]
            spans.append({"role": role, "start": len(before), "stop": len(now),
                          "text_start": head if found else None, "text_stop": len(now) - tail if found else None})
        else:
            spans.append({"role": role})
        before = now
    return before, spans, rewrites


def format_conversations(turns: DataFrame, render: Render = marked_turns, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """A row for each conversation: its id, ``formatted`` text, ``spans`` and ``rewrites``."""
    result = pa.struct([("formatted", pa.string()), ("spans", pa.list_(pa.struct(
        [("role", pa.string()), *((n, pa.int32()) for n in ("start", "stop", "text_start", "text_stop"))]))), ("rewrites", pa.int32())])

    @F.arrow_udf(f"struct<formatted:string,spans:{SPANS},rewrites:int>")
    def render_all(column: pa.Array) -> pa.Array:
        rows = (turn_spans([(t["role"], t["text"]) for t in c], render) for c in column.to_pylist())
        return pa.array([dict(zip(("formatted", "spans", "rewrites"), r)) for r in rows], result)

    filled = lambda c: F.coalesce(F.col(c), F.lit("")).alias("role" if c == role else "text")
    ordered = F.array_sort(F.collect_list(F.struct(F.col(turn).isNull().alias("last"), F.col(turn).alias("turn"), filled(role), filled(text))))
    return (turns.groupBy(F.col(conv_id).alias("conv_id")).agg(ordered.alias("turns"))
            .select("conv_id", render_all("turns").alias("found")).select("conv_id", "found.*"))
