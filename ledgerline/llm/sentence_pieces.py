"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Byte-pair encoding merges the neighbours whose merged piece scores best, until
none are left. With dropout a keyed hash skips some merges, so the same word
gets other pieces at other places, in other texts or with another seed. Many
words are merged side by side in arrays.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from ledgerline.llm.texts import map_texts
from ledgerline.llm.word_hashes import SpanHasher, mix

MODEL_FILE = "piece_bpe_32k.model"
#: Share of merges that are skipped.
DROPOUT = 0.1
#: Longer words are merged one by one with a heap.
LONG_WORD = 64
#: Characters of words that are merged side by side.
SIDE_BY_SIDE = 1 << 18

SPACE = "\u2581"
NONE = np.int64(1 << 62)
#: Size of the table of merges, as a power of two.
SLOT_BITS = 19
NORMAL, BYTE = 1, 6


class Pieces:
    """A model's pieces and the merges they allow."""

    def __init__(self, path: str) -> None:
        model = model_format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.size = len(model.pieces)
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.bytes = np.zeros(256, np.int32)
        self.surface = [b""] * self.size
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                self.surface[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == NORMAL:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
        self.widths = np.array([len(s) for s in self.surface])
        self.text = np.frombuffer(b"".join(self.surface), np.uint8)
        scores = np.array([p.score for p in model.pieces])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces that go on after a space are not supported")
        #: The piece of each character; those without one are numbered from ``size`` by code point.
        self.first = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i
        self.first[ord(" ")] = ids[SPACE]
        self.first[ord(SPACE)] = self.size + ord(SPACE)
        self.merges = {(ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self._index()

    def _index(self) -> None:
        """An open hash table of the merges: a pair is at its slot or in the next few."""
        self.slots = 1 << SLOT_BITS
        self.keys = np.full(self.slots + 64, -1, np.int64)
        self.values = np.full(self.slots + 64, -1, np.int32)
        self.reach = 1
        for (a, b), i in self.merges.items():
            key = a << 32 | b
            slot = start = int(self._slot(np.array([key]))[0])
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.values[slot] = key, i
            self.reach = max(self.reach, slot - start + 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1."""
        keys = a.astype(np.int64) << 32 | b
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], -1)
        open_ = np.flatnonzero((found < 0) & (self.keys[slots] >= 0))
        for step in range(1, self.reach):
            at = slots[open_] + step
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
            if not len(open_):
                break
        return found


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def skipped(word: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray, dropout: float) -> np.ndarray:
    """Whether a keyed hash drops the merge of two neighbouring spans of a word."""
    if not dropout:
        return np.zeros(len(word), bool)
    span = (start.astype(np.uint64) << np.uint64(42)) | (middle.astype(np.uint64) << np.uint64(21)) | end.astype(np.uint64)
    return mix(word ^ mix(span)) < np.uint64(int(dropout * 2**64))


def merge_one(symbols: np.ndarray, key: int, model: Pieces, dropout: float) -> list[int]:
    """The pieces of one word, by a heap of candidate merges."""
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    symbols, agenda = symbols.tolist(), []
    word = np.array([key], np.uint64)

    def propose(a: int) -> None:
        b = after[a]
        if a < 0 or b >= len(symbols) or (piece := model.merges.get((symbols[a], symbols[b]))) is None:
            return
        if not skipped(word, *(np.array([x]) for x in (a, b, after[b])), dropout)[0]:
            heapq.heappush(agenda, (int(model.rank[piece]), a, b, after[b], piece))

    for i in range(len(symbols) - 1):
        propose(i)
    while agenda:
        _, a, b, end, piece = heapq.heappop(agenda)
        if symbols[a] < 0 or after[a] != b or symbols[b] < 0 or after[b] != end:
            continue  # one of the two has been merged since
        symbols[a], symbols[b], after[a] = piece, -1, end
        if end < len(symbols):
            before[end] = a
        if before[a] >= 0:
            propose(before[a])
        propose(a)
    return [s for s in symbols if s >= 0]


def merge_all(symbols: np.ndarray, sizes: np.ndarray, words: np.ndarray, model: Pieces, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of many words, one after the other, and how many each has.

    Each turn makes the best merge of every word that still has one.
    """
    places = (np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    ends = places + np.int32(1)

    def candidates(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the pairs that begin ``at``: rank and place of the merge, and its piece."""
        following = np.minimum(at + 1, len(symbols) - 1)
        piece = np.where((owner[at] == owner[following]) & (following > at), model.merged(symbols[at], symbols[following]), -1)
        some = np.flatnonzero(piece >= 0)
        a, b = at[some], following[some]
        piece[some[skipped(words[owner[a]], places[a], places[b], ends[b], dropout)]] = -1
        return np.where(piece >= 0, model.rank[piece] << 8 | places[at], NONE), piece

    best, piece = candidates(np.arange(len(symbols)))
    done_symbols, done_owner = [], []
    while len(symbols):
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(best, heads), np.diff(np.append(heads, len(symbols))))
        finished = lowest == NONE
        done_symbols.append(symbols[finished])
        done_owner.append(owner[finished])
        chosen = (best == lowest) & ~finished
        at = np.flatnonzero(chosen)
        symbols[at], ends[at] = piece[at], ends[at + 1]
        keep = ~finished
        keep[at + 1] = False
        kept = np.flatnonzero(keep)
        symbols, places, owner, ends, best, piece, chosen = (x.take(kept) for x in (symbols, places, owner, ends, best, piece, chosen))
        if len(symbols):
            changed = np.flatnonzero(chosen | np.append(chosen[1:], False))
            best[changed], piece[changed] = candidates(changed)
    symbols, owner = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_owner, owner])
    return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def _spread(values: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The runs of ``values`` numbered ``wanted``, one after the other."""
    firsts, counts = np.cumsum(sizes) - sizes, sizes[wanted]
    return values[np.arange(counts.sum()) + np.repeat(firsts[wanted] - (np.cumsum(counts) - counts), counts)]


def _as_bytes(symbols: np.ndarray, model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Characters without a piece as the pieces of their UTF-8 bytes; how many pieces each symbol gives."""
    points = symbols - model.size
    counts = np.where(points < 0, 1, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
    out = np.repeat(symbols, counts)
    at = np.flatnonzero(out >= model.size)
    if len(at):
        left = (np.repeat(np.cumsum(counts), counts) - np.arange(len(out)) - 1)[at]  # bytes that follow
        total, point = np.repeat(counts, counts)[at], out[at] - model.size
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[total]
        out[at] = model.bytes[np.where(left == total - 1, lead | point >> 6 * left, 0x80 | (point >> 6 * left) & 0x3F)]
    return out, counts


def encode(texts: list[str], model: Pieces, dropout: float = DROPOUT, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all texts, one after the other, and how many each text has."""
    sizes = np.array([len(t) + 1 if t else 0 for t in texts])
    points = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int32), sizes
    symbols = model.first[points]
    ends = np.cumsum(sizes)
    filled = np.flatnonzero(sizes)
    # A word begins at a run of spaces and around characters without a piece, across which nothing merges.
    space, unknown = points == ord(" "), symbols >= model.size
    begins = unknown | np.append(True, unknown[:-1] | (space[1:] & ~space[:-1]) if len(points) > 1 else [])
    begins[(ends - sizes)[filled]] = True
    starts = np.flatnonzero(begins)
    stops = np.append(starts[1:], len(points))
    hashed = SpanHasher(mix(points.astype(np.uint64) + np.uint64(1)))
    text_of = np.searchsorted(ends[filled], starts, side="right")
    if dropout:
        # Every word draws its own merges, by its text and its place there.
        own_text = mix(hashed((ends - sizes)[filled], ends[filled]) ^ mix(np.array([seed + 1], np.uint64)))
        words = mix(own_text[text_of] + (starts - (ends - sizes)[filled][text_of]).astype(np.uint64))
        first = which = np.arange(len(words))
    else:
        words, first, which = np.unique(hashed(starts, stops), return_index=True, return_inverse=True)
    lengths = (stops - starts)[first]
    short = np.flatnonzero(lengths <= LONG_WORD)
    order = np.concatenate([short, np.flatnonzero(lengths > LONG_WORD)])
    new_place = np.empty(len(order), np.int64)
    new_place[order] = np.arange(len(order))
    parts = np.split(short, np.flatnonzero(np.diff(np.cumsum(lengths[short]) // SIDE_BY_SIDE)) + 1)
    merged = [merge_all(_spread(symbols, stops - starts, first[p]), lengths[p], words[p], model, dropout) for p in parts]
    made, counts = (np.concatenate(x) for x in zip(*merged, strict=True))
    long = [np.array(merge_one(symbols[starts[first[i]] : stops[first[i]]], int(words[i]), model, dropout), np.int32) for i in order[len(short) :]]
    made, counts = np.concatenate([made, *long]), np.concatenate([counts, [len(x) for x in long]]).astype(np.int64)
    made, widths = _as_bytes(made, model)
    counts = np.add.reduceat(widths, np.cumsum(counts) - counts)
    tokens = _spread(made, counts, new_place[which])
    totals = np.zeros(len(texts), np.int64)
    np.add.at(totals, filled[text_of], counts[new_place[which]])
    return tokens.astype(np.int32), totals


def decode(tokens: list[int], model: Pieces) -> str:
    """The text that ``encode`` turned into ``tokens``, whatever merges were dropped."""
    return b"".join(map(model.surface.__getitem__, tokens)).decode()[1:]


def decoded(tokens: np.ndarray, counts: np.ndarray, model: Pieces) -> list[bytes]:
    """The UTF-8 bytes of many texts, each after a space, from their pieces."""
    data = _spread(model.text, model.widths, tokens).tobytes()
    ends = np.concatenate([[0], np.cumsum(model.widths[tokens])])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]


def encode_documents(
    docs: DataFrame, model_file: str | None = None, keys: tuple[str, ...] = ("doc_id",), text: str = "text", dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """``keys``, ``pieces``, ``n_pieces`` and ``lossless`` for every row.

    ``lossless`` tells whether the pieces decode to the text again. The same
    text and seed always give the same pieces. A null or empty text has none.
    ``model_file`` is a byte-pair SentencePiece model with byte fallback, by
    default the one in the folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

    def apply(texts: list[str]) -> tuple[pa.Array, np.ndarray, list[bool]]:
        model = pieces(path)
        tokens, counts = encode(texts, model, dropout, seed)
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        same = [found == (b" " + t.encode() if t else b"") for found, t in zip(decoded(tokens, counts, model), texts, strict=True)]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)), counts, same

    return map_texts(docs, keys, text, "pieces array<int>, n_pieces int, lossless boolean", apply)
