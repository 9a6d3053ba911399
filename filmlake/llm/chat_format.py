"""Formatting conversations for training, with the place of every turn and the loss mask.

The template is a black box from turns to text. It is rendered for one turn more each time, and each
output is compared with the one before: what was added is the new turn's span. A template that
changes what it wrote for earlier turns is detected that way and reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]

_START, _END, _ROLE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_PROBE = "\x00probe\x00"

SCHEMA = ("conv_id long, n_turns long, formatted string, rewrites_history boolean, "
          "spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>")


def escape(text: str) -> str:
    """Text in which no control string can occur: every ``<``, backslashes, ``|`` gets one backslash more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: Iterable[Turn]) -> str:
    """The default template: turns between control strings, roles and texts escaped."""
    return "".join(f"{_START}{escape(role).replace(chr(10), _ROLE_BREAK)}\n{escape(text)}{_END}" for role, text in turns)


def parse(formatted: str) -> list[Turn]:
    """The turns that :func:`render` was given."""
    return [(unescape(role.replace(_ROLE_BREAK, "\n")), unescape(text)) for role, text in _TURN.findall(formatted)]


def turn_spans(turns: list[Turn], template: Callable[[list[Turn]], str] = render) -> tuple[str, list | None]:
    """The formatted conversation and, per turn, (role, start, end, text_start, text_end).

    No spans come back (None) when the template rewrites history, or doesn't write a turn's text in
    one place.
    """
    before, spans = template([]), []
    for i, (role, text) in enumerate(turns):
        output = template(turns[:i + 1])
        # The same turn with a text that occurs nowhere else shows where the text goes.
        head, found, tail = template([*turns[:i], (role, _PROBE)]).rpartition(_PROBE)
        if not (found and output.startswith(before) and output.startswith(head) and output.endswith(tail)):
            return template(turns), None
        spans.append((role, len(before), len(output), len(head), len(output) - len(tail)))
        before = output
    return before, spans


def format_conversations(conversations: DataFrame, template: Callable[[list[Turn]], str] = render) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, rewrites_history, spans.

    Rows are put in the order of their turn (NULL first), then role and text, so repeated turns have a
    fixed order; repeated rows are turns of their own. NULL roles and texts count as empty, and rows with
    a NULL conv_id form one conversation. Further columns are not read. Spans count characters; the loss
    mask is the text of every assistant turn. A conversation is one output row, so it has to fit a task.
    """
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"].array, batch["turns"], strict=True):
                formatted, spans = turn_spans([(t["role"], t["text"]) for t in turns], template)
                names = ("role", "start", "end", "text_start", "text_end")
                rows.append((conv_id, len(turns), formatted, spans is None,
                             None if spans is None else [dict(zip(names, s, strict=True)) for s in spans]))
            out = pd.DataFrame(rows, columns=["conv_id", "n_turns", "formatted", "rewrites_history", "spans"])
            yield out.astype({"conv_id": "Int64"})

    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInPandas(run, SCHEMA))


def loss_text(formatted: str, spans: Iterable[dict]) -> str:
    """All text under the loss mask, unescaped."""
    return "".join(unescape(formatted[s["text_start"]:s["text_end"]]) for s in spans if s["role"] == "assistant")
