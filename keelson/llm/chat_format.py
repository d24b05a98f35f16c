"""Conversations as training text, with a loss mask over the tokens of chosen roles.

A turn is written as ``<|role|>`` role ``<|text|>`` text ``<|end|>``. The three
marks are added to the tokenizer as special tokens, so no token crosses the edge
of a text. Inside roles and texts every ``<|`` gets a backslash between its two
characters (``<\\|`` gets one more), so marks there stay plain text and can be
restored exactly.

A whole conversation is encoded once. The tokens of a turn are found by binary
search for the turn's edges among the sorted offsets of the tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.processors import ByteLevel

from keelson.llm.pieces import in_groups

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
TURN = re.compile(f"{re.escape(ROLE)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
FORMATTED = "formatted string, token_ids array<int>, loss_spans array<struct<first:int,last:int>>"
STEP = 128  # conversations in Python's memory at once
READ = "turns array<struct<role:string,text:string>>, loss_text string"


def escape(text: str) -> str:
    """Add a backslash inside every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[dict], loss_roles: frozenset[str]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and where in it the texts of ``loss_roles`` stand, in code points."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = f"{ROLE}{escape(turn['role'] or '')}{TEXT}"
        text = escape(turn["text"] or "")
        if turn["role"] in loss_roles:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += head, text, END
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def token_spans(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[dict]:
    """Token ranges ``first`` to ``last`` (exclusive) of spans of code points that start and end at token edges."""
    starts = np.fromiter((start for start, _ in offsets), np.int64, len(offsets))
    found = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))
    return [{"first": first, "last": last} for first, last in found.tolist()]


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """A byte-level tokenizer that knows the marks and whose offsets cover white space too."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in (ROLE, TEXT, END)])
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


def format_conversations(rows: DataFrame, tokenizer_file: str, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id``: the formatted text, its token ids and the token ranges that count for the loss.

    ``rows`` holds one row per turn: conv_id, turn, role, text. Turns are ordered
    by ``turn`` (null first), equal ones by role and text; repeated rows are
    repeated turns. A null role or text is empty. Rows without a ``conv_id``
    form one conversation. Other columns are ignored. An empty table gives an
    empty one. A conversation is one training example, so it must fit in memory.
    """
    roles = frozenset(loss_roles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in (whole.slice(start, STEP) for whole in batches for start in range(0, len(whole), STEP)):
            rendered = [render(turns, roles) for turns in batch.column(1).to_pylist()]
            ids, spans = [], []
            of_spans = iter(rendered)
            for group in in_groups([text for text, _ in rendered], most_chars=200_000):
                for encoding in tokenizer.encode_batch(group, add_special_tokens=False):
                    ids.append(np.array(encoding.ids, np.int32))
                    spans.append(token_spans(encoding.offsets, next(of_spans)[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text for text, _ in rendered], pa.string()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                ["conv_id", "formatted", "token_ids", "loss_spans"])

    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")).mapInArrow(
        run, f"conv_id {kind}, {FORMATTED}")


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add what the token ids say: the turns, and the text under the loss mask with its marks restored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in (whole.slice(start, STEP) for whole in batches for start in range(0, len(whole), STEP)):
            all_turns, losses = [], []
            for ids, spans in zip(batch.column("token_ids").to_pylist(), batch.column("loss_spans").to_pylist()):
                whole = tokenizer.decode(ids, skip_special_tokens=False)
                all_turns.append([{"role": unescape(role), "text": unescape(text)} for role, text in TURN.findall(whole)])
                losses.append("".join(unescape(tokenizer.decode(ids[s["first"]:s["last"]], skip_special_tokens=False)) for s in spans))
            more = [pa.array(all_turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(losses, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "turns", "loss_text"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "token_ids", "loss_spans").mapInArrow(run, f"conv_id {kind}, {FORMATTED}, {READ}")
