"""Benchmark passages in training documents, found with one Aho-Corasick automaton."""

from __future__ import annotations

import functools
from collections import defaultdict

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_texts

#: Words of an item that must follow each other in a document.
WINDOW_WORDS = 10
#: Bytes of benchmark text in one automaton, which takes some hundred times as much memory.
AUTOMATON_BYTES = 250_000

#: Lower-cases A-Z and turns all other ASCII characters but digits and letters into spaces.
NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

Items = tuple[tuple[str | None, str], ...]


def _windows(words: list[bytes]) -> list[list[bytes]]:
    return [words[i : i + WINDOW_WORDS] for i in range(max(1, len(words) - WINDOW_WORDS + 1))] if words else []


@functools.lru_cache(maxsize=1)
def _automaton(items: Items) -> ahocorasick.Automaton | None:
    """Maps each window, as words between spaces, to its length and its items."""
    owners = defaultdict(set)
    for item_id, text in items:
        for window in _windows(text.encode().translate(NORMAL).split()):
            owners[b" ".join(window), len(window)].add(item_id)
    automaton = ahocorasick.Automaton()
    for (window, n), ids in owners.items():
        automaton.add_word(f" {window.decode('latin-1')} ", (n, frozenset(ids)))
    automaton.make_automaton()
    return automaton if owners else None


def _parts(benchmark: DataFrame, item_id: str, text: str) -> list[Items]:
    """The items, dealt to as many automata as their size asks for."""
    parts, size = [[]], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.coalesce(text, F.lit(""))).distinct().toLocalIterator():
        if size + len(row[1]) > AUTOMATON_BYTES and parts[-1]:
            parts.append([])
            size = 0
        parts[-1].append((row[0], row[1]))
        size += len(row[1])
    return [tuple(sorted(p, key=lambda x: (x[0] or "", x[1]))) for p in parts]


def _spans(data: bytes, covered: np.ndarray) -> list[dict[str, int]]:
    """Runs of covered words as code point offsets; ``data`` is the text with bytes in their first places."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], raw != 0x20, [0]]).astype(np.int8)))
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    runs = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]).astype(np.int8)))
    return [{"start": int(points[edges[2 * a]]), "end": int(points[edges[2 * b - 1]])} for a, b in zip(runs[::2], runs[1::2], strict=True)]


def contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_hit, items, spans`` for every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z. A document word is hit if it lies in an occurrence of ten consecutive
    words of an item, or of a whole shorter item. ``items`` are the ids found,
    sorted as strings; an item without an id marks words but is not listed.
    ``spans`` are the hit passages as code point offsets in the original text.
    Null and empty texts have no words.

    The benchmark, a test suite of fixed size, is sent to all executors. Each
    text is scanned once, whatever the number of items. A benchmark above
    ``AUTOMATON_BYTES`` is searched with several automata in turn, of which a
    worker holds one.
    """
    parts = docs.sparkSession.sparkContext.broadcast(_parts(benchmark, item_id, item_text))

    def scan(texts: list[str]) -> tuple[list, ...]:
        counts, covered, found = [], {}, defaultdict(set)
        for part in parts.value:
            automaton = _automaton(part)
            counts = []
            for i, original in enumerate(texts):
                words = original.encode().translate(NORMAL).split()
                counts.append(len(words))
                if automaton is None:
                    continue
                joined = f" {b' '.join(words).decode('latin-1')} "
                seen = at = 0
                for end, (n, ids) in automaton.iter(joined):
                    seen += joined.count(" ", at, end)  # words up to here
                    at = end
                    covered.setdefault(i, np.zeros(len(words), bool))[seen - n : seen] = True
                    found[i] |= ids
        return (
            counts,
            [int(covered[i].sum()) if i in covered else 0 for i in range(len(texts))],
            [sorted(found[i] - {None}) if i in found else [] for i in range(len(texts))],
            [_spans(t.encode().translate(NORMAL), covered[i]) if i in covered else [] for i, t in enumerate(texts)],
        )

    schema = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
    return map_texts(docs, [doc_id], text, schema, scan)
