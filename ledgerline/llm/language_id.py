"""Language identification by cross-parsing: the language whose sample explains a text in the fewest phrases."""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_texts

#: The learned sample of each language: so many texts, so many characters of each, so many bytes in all.
SAMPLE_TEXTS = 100
SAMPLE_CHARS = 1000
SAMPLE_BYTES = 32_000

#: Texts are parsed side by side in pieces of so many bytes; each piece begins a new phrase.
PIECE_BYTES = 512
NEW_PHRASE = 1 << 30
LETTER = re.compile(r"[^\W\d_]")
#: Lower-cases A-Z and turns each other ASCII character into a space.
NORMAL = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

Samples = tuple[tuple[str, bytes], ...]


def _normal(text: str) -> bytes:
    return re.sub(rb" +", b" ", text.encode().translate(NORMAL))


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``sample``."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in sample:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in following[state]:
            following[state][byte] = new
            state = link[state]
        if state >= 0:
            target = following[state][byte]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and following[state].get(byte) == target:
                    following[state][byte] = copy
                    state = link[state]
        last = new
    return following


@lru_cache(maxsize=1)
def _tables(samples: Samples) -> tuple[np.ndarray, int, list[np.ndarray]]:
    """The class of each byte, the number of classes, and each language's next states.

    A state that cannot read a byte goes on from the start and flags a new
    phrase. Class 0 pads short pieces and changes nothing; class 1 holds bytes
    that no sample has.
    """
    known = sorted(set(b"".join(sample for _, sample in samples)))
    classes = np.ones(256, np.int32)
    classes[known] = np.arange(2, len(known) + 2)
    tables = []
    for _, sample in samples:
        following = suffix_automaton(sample)
        table = np.full((len(following), len(known) + 2), NEW_PHRASE, np.int32)
        for byte, state in following[0].items():
            table[:, classes[byte]] = state | NEW_PHRASE
        for state, targets in enumerate(following):
            table[state, classes[list(targets)]] = list(targets.values())
        table[:, 0] = np.arange(len(following))
        tables.append(table.ravel())
    return classes, len(known) + 2, tables


def phrases(texts: list[bytes], samples: Samples) -> np.ndarray:
    """The number of phrases of each text in each language.

    A phrase is the longest run of bytes that occurs in the language's sample.
    """
    classes, width, tables = _tables(samples)
    sizes = np.array([len(t) for t in texts])
    pieces = -(-sizes // PIECE_BYTES)
    flat = np.zeros(int(pieces.sum()) * PIECE_BYTES, np.int32)
    firsts = np.concatenate([[0], np.cumsum(pieces)])
    for text, first in zip(texts, firsts, strict=False):
        flat[first * PIECE_BYTES : first * PIECE_BYTES + len(text)] = classes[np.frombuffer(text, np.uint8)]
    steps = np.ascontiguousarray(flat.reshape(-1, PIECE_BYTES).T)
    counts = np.zeros((len(texts), len(tables)), np.int64)
    for language, table in enumerate(tables):
        state = np.zeros(steps.shape[1], np.int32)
        ended = np.ones(steps.shape[1], np.int32)
        for step in steps:
            state = table[state * width + step]
            ended += state >> 30
            state &= NEW_PHRASE - 1
        counts[:, language] = np.diff(np.concatenate([[0], np.cumsum(ended)])[firsts])
    return counts


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Samples:
    """A sample of each language: the beginnings of ``SAMPLE_TEXTS`` texts drawn by a hash of their ids.

    The bound holds for learning only. Rows without a language or text teach nothing.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = known.select(F.col(lang).alias("lang"), F.col(doc_id).alias("id")).withColumn("place", F.row_number().over(drawn))
    chosen = F.broadcast(ids.where(F.col("place") <= SAMPLE_TEXTS).select("id").distinct())  # SAMPLE_TEXTS for each language
    rows = known.join(chosen, known[doc_id] == chosen["id"], "left_semi").select(lang, F.left(F.col(text), F.lit(SAMPLE_CHARS)), F.xxhash64(doc_id))
    samples: dict[str, list[tuple[int, bytes]]] = {}
    for name, start, order in rows.collect():
        samples.setdefault(name, []).append((order, _normal(start)))
    joined = {name: b" ".join(t for _, t in sorted(parts))[:SAMPLE_BYTES] for name, parts in samples.items()}
    return tuple((name, sample) for name, sample in sorted(joined.items()) if sample.strip())


def identify_languages(docs: DataFrame, samples: Samples, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keys``, ``lang_pred`` and ``score`` for every row, from its whole text.

    The language with the lowest cross-entropy wins: phrases times the bits
    that point at a place in the sample, for each byte. ``score`` runs from 0
    to 1 and is 0.5 if the next language explains the text as well. A null
    text, one without letters, and any text if no language was learned, is
    ``und`` with score 0. Of languages that tie, the first by name wins.
    """

    def identify(texts: list[str]) -> tuple[list[str], list[float]]:
        if not samples:
            return ["und"] * len(texts), [0.0] * len(texts)
        bits = phrases([_normal(t) for t in texts], samples) * np.array([math.log2(len(s) + 1) for _, s in samples])
        ordered = np.sort(bits, axis=1)
        rival = ordered[:, min(1, len(samples) - 1)]
        share = rival / np.maximum(ordered[:, 0] + rival, 1e-9)
        names = [samples[i][0] for i in bits.argmin(axis=1)]
        lettered = [LETTER.search(t) is not None for t in texts]
        return [n if w else "und" for n, w in zip(names, lettered, strict=True)], np.where(lettered, share, 0.0).tolist()

    return map_texts(docs, keys, text, "lang_pred string, score double", identify)
