"""Credentials in texts: a trigram index narrows the search, each rule's pattern decides."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op
from re import _parser

from pyspark.sql import DataFrame

from ledgerline.llm.texts import map_texts


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if their group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)

#: Alternatives, one of which holds in every match; each is a set of trigrams that all occur.
Query = frozenset[frozenset[str]]
#: Above this, a part of a pattern is taken to match anything.
MOST_STRINGS = 64


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case; None if there are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(c).lower() for _, c in value}
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
        once = _sequence(value[2])
        return once if value[0] or once is None else once | {""}
    return None


def _sequence(nodes: Sequence[tuple]) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """What trigrams a text in lower case needs for ``pattern`` to match; empty if it needs none.

    The pattern is split into runs of parts that match few strings. The run
    whose shortest string is longest gives the query: a match holds one of its
    strings, and so all trigrams of that string.
    """
    runs: list[set[str]] = [{""}]
    for node in _parser.parse(pattern):
        more = _strings(node)
        if more is None or len(runs[-1]) * len(more) > MOST_STRINGS:
            runs.append({""})
        if more is not None and len(more) <= MOST_STRINGS:
            runs[-1] = {a + b for a in runs[-1] for b in more}
    best = max(runs, key=lambda run: min(map(len, run)))
    if min(map(len, best)) < 3:
        return frozenset()
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best)


@lru_cache
def _compiled(rule: Rule) -> tuple[re.Pattern[str], Query]:
    return re.compile(rule.pattern), trigram_query(rule.pattern)


def _candidates(query: Query, postings: dict[str, set[int]], everything: range) -> Sequence[int]:
    if not query:
        return everything
    return sorted(set().union(*(set.intersection(*(postings[t] for t in wanted)) for wanted in query)))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row: ``kind, start, end`` of each secret as code point offsets.

    For each batch of texts an index maps every trigram that the rules ask for
    to the texts that hold it. A rule's pattern runs only over texts that its
    trigram query selects; a rule that needs no trigram runs over all. Matches
    of one rule do not overlap, and one that is too short still uses up its
    characters. Spans come by start, then in the order of the rules. Null and
    empty texts have none.
    """
    rules = tuple(rules)

    def scan(texts: list[str]) -> tuple[list]:
        lowered = [t.lower() for t in texts]
        grams = {g for r in rules for wanted in _compiled(r)[1] for g in wanted}
        postings = {g: {i for i, t in enumerate(lowered) if g in t} for g in sorted(grams)}
        spans = [[] for _ in texts]
        for order, rule in enumerate(rules):
            pattern, query = _compiled(rule)
            for i in _candidates(query, postings, range(len(texts))):
                spans[i] += [
                    (m.start(), order, m.end())
                    for m in pattern.finditer(texts[i])
                    if m.end(rule.group) - m.start(rule.group) >= rule.least
                ]
        return ([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)] for s in spans],)

    return map_texts(docs, [doc_id], text, "spans array<struct<kind:string,start:long,end:long>>", scan)
