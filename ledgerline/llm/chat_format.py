"""Chat training sequences in which conversations share their common turns.

Conversations with the same first turns form a tree. A packed sequence holds
such trees depth-first, each shared turn once, with the position of every
token in its conversation and the intervals that its turn may attend to.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerline.llm.texts import map_batches

#: A sequence ends before this many tokens; one longer conversation has a sequence to itself.
SEQUENCE_TOKENS = 8192
TOKENIZER_FILE = "byte_bpe_50k.json"

#: A turn is <turn>role<text>text</turn>.
CONTROL = re.compile(r"\\|<(?=/?turn>|text>)")
ESCAPED = re.compile(r"\\([\\<])")
TURN = re.compile(r"<turn>((?:\\.|[^\\<]|<(?!text>))*)<text>((?:\\.|[^\\<]|<(?!/turn>))*)</turn>", re.DOTALL)

PACKED = (
    "tokens array<int>, positions array<int>, loss array<boolean>, "
    "turns array<struct<start:int,end:int,parent:int,attends:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:long,last_turn:int>>"
)


def escape(text: str) -> str:
    """``text`` with a backslash before each backslash and each control string."""
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Sequence:
    """A packed sequence under construction; ``branch`` is the path to the last conversation's end."""

    def __init__(self) -> None:
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.loss: list[bool] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.branch: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns of a conversation the current branch has already."""
        n = 0
        while n < min(len(turns), len(self.branch)) and self.branch[n][0] == turns[n]:
            n += 1
        return n

    def add_turn(self, turn: tuple[str, str], parts: list[list[int]]) -> None:
        parent = self.turns[self.branch[-1][1]] if self.branch else None
        start = len(self.tokens)
        position = self.positions[parent["end"] - 1] + 1 if parent else 0
        for k, part in enumerate(parts):
            self.tokens += part
            self.loss += [k == 1 and turn[0] == "assistant"] * len(part)
        end = len(self.tokens)
        self.positions += range(position, position + end - start)
        attends = [dict(a) for a in parent["attends"]] if parent else []
        if attends and attends[-1]["end"] == start:
            attends[-1]["end"] = end
        else:
            attends.append({"start": start, "end": end})
        self.turns.append({"start": start, "end": end, "parent": self.branch[-1][1] if self.branch else -1, "attends": attends})
        self.branch.append((turn, len(self.turns) - 1))

    def row(self) -> dict:
        return {name: getattr(self, name) for name in ("tokens", "positions", "loss", "turns", "conversations")}


def _pack(conversations: Iterator[tuple[int, list[tuple[str, str]]]], tokenizer: Tokenizer) -> Iterator[dict]:
    sequence = Sequence()
    for conv_id, turns in conversations:
        n = sequence.shared(turns)
        texts = [part for role, text in turns for part in (f"<turn>{escape(role)}<text>", escape(text), "</turn>")]
        encoded = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        if sequence.tokens and len(sequence.tokens) + sum(map(len, encoded[3 * n :])) > SEQUENCE_TOKENS:
            yield sequence.row()
            sequence, n = Sequence(), 0
        del sequence.branch[n:]
        for k in range(n, len(turns)):
            sequence.add_turn(turns[k], encoded[3 * k : 3 * k + 3])
        sequence.conversations.append({"conv_id": conv_id, "last_turn": sequence.branch[-1][1]})
    if sequence.conversations:
        yield sequence.row()


def pack_conversations(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Packed sequences of all conversations in ``rows`` (``conv_id, turn, role, text``).

    Conversations are sorted by their turns, so those that share first turns
    follow each other, and a sequence is filled from that order up to
    ``SEQUENCE_TOKENS``. A turn is thus stored once for each sequence that
    needs it. Conversations that begin alike may be any share of all: the sort
    also looks at later turns and ids, so tasks split them.

    Each turn attends to itself and to the turns before it in its conversation:
    ``attends`` lists their intervals of tokens. ``loss`` marks the texts of
    assistants. Rows come by turn, then role and text; repeated ones are kept.
    Null roles and texts are empty. Control strings inside them are escaped.
    An empty table has no sequences. ``tokenizer`` is the path of a byte-level
    tokenizer, by default one in the folder that TOKENIZER_DIR names.
    """
    path, schema = _path(tokenizer), StructType.fromDDL(PACKED)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    keyed = whole.select("conv_id", "turns", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        read = (
            (conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()]) for b in batches for conv_id, turns in zip(*b.columns, strict=True)
        )
        for sequence in _pack(read, _tokenizer(path)):
            yield pa.RecordBatch.from_pylist([sequence], schema=arrow)

    return map_batches(ordered, pack, schema)


def unpack_conversations(packed: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars`` of every conversation, read from packed tokens alone.

    ``loss_text`` is the unescaped text under the loss mask, turn by turn.
    """
    path = _path(tokenizer)
    schema = StructType.fromDDL("conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        decode = _tokenizer(path).decode_batch
        for batch in batches:
            for row in batch.to_pylist():
                spans = [(t["start"], t["end"]) for t in row["turns"]]
                texts = decode([row["tokens"][a:b] for a, b in spans], skip_special_tokens=False)
                masked = decode([[t for t, m in zip(row["tokens"][a:b], row["loss"][a:b], strict=True) if m] for a, b in spans], skip_special_tokens=False)
                found = []
                for conversation in row["conversations"]:
                    branch, at = [], conversation["last_turn"]
                    while at >= 0:
                        branch.append(at)
                        at = row["turns"][at]["parent"]
                    formatted = "".join(texts[i] for i in reversed(branch))
                    turns = [{"role": unescape(role), "text": unescape(text)} for role, text in TURN.findall(formatted)]
                    loss = "".join(unescape(masked[i]) for i in reversed(branch))
                    found.append({"conv_id": conversation["conv_id"], "turns": turns, "loss_text": loss, "formatted_chars": len(formatted)})
                yield pa.RecordBatch.from_pylist(found, schema=arrow)

    return map_batches(packed, unpack, schema)
