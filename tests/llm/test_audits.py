"""Repeated passages, source vocabularies and filter interactions against plain Python, on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest

from ledgerline.llm import queries, repeated_passages, source_divergence
from ledgerline.llm.repeated_passages import WINDOW, without_repeats

SCHEMA = "doc_id long, text string, lang string, source string, id string, kept string, anchor long, value string"
FILTERS = {
    "A": lambda text, words: len(words) < 100,
    "B": lambda text, words: 100 * len(set(words)) < 80 * len(words),
    "C": lambda text, words: 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
    "D": lambda text, words: bool(re.search(r"[#$%&*|]", text)),
}


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeinorstué", k=draw.randint(2, 7))) for _ in range(words))


def _texts() -> list[str | None]:
    """Made-up texts that share passages of many lengths, with odd ones among them."""
    passage, other = _prose(1, 90), _prose(2, 60)
    shared = [f"{_prose(10 + i, 5 * i)} {passage[i : 150 + 17 * i]} {_prose(50 + i, 9)}" for i in range(20)]
    odd = [None, "", " \t\n", "x", "-" * 1_000, "ab " * 300, "word " * 120, "A" * 150, "# " + _prose(3, 130), other + other, _prose(4, 3_000)]
    return shared + odd + [other + "é", other + "è", passage, passage, passage.upper(), "éé" * 99, "é" * 150]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Ids, texts, languages and sources; columns beyond them have names that operators use."""
    langs, sources = ["en", "en", "de", None], ["web", "books", None, "wébsite", "Web"]
    found = [(i, text, langs[i % 4], sources[i * i % 5]) for i, text in enumerate(_texts())]
    words = ["common", "Shared", "groß", "étude", "unusualWord" * 3, "unusualwordUnusualWord"]
    draw = random.Random(5)
    found += [(100 + i, ", ".join(draw.choices(words, k=8)), "en", sources[i % 5]) for i in range(60)]
    return found + [(200, "no terms: 123", "fr", "a"), (201, None, "fr", "b")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    """The made-up rows as the tables that queries read."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, "x", "y", 1, "z") for r in rows], SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], r[0] % 2, int(r[0] % 3 == 0)) for r in rows if r[0] % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _without_repeats(texts: list[bytes]) -> list[tuple[bytes, list[tuple[int, int]]]]:
    starts = Counter(t[i : i + WINDOW] for t in texts for i in range(len(t) - WINDOW + 1))
    found = []
    for text in texts:
        gone = set()
        for i in range(len(text) - WINDOW + 1):
            if starts[text[i : i + WINDOW]] > 1:
                gone.update(range(i, i + WINDOW))
        runs = [(i, next(j for j in range(i, len(text) + 1) if j not in gone)) for i in sorted(gone) if i - 1 not in gone]
        found.append((bytes(b for i, b in enumerate(text) if i not in gone), runs))
    return found


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 2])
def test_repeated_bytes_go_and_others_stay(spark, folder, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "TOGETHER", 10)
    texts = [(r[1] or "").encode() for r in rows]
    want = {
        r[0]: (len(text), sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept).hexdigest())
        for r, text, (kept, runs) in zip(rows, texts, _without_repeats(texts), strict=True)
    }
    assert {r.doc_id: tuple(r)[1:] for r in queries.document_repeats(spark, folder).collect()} == want


def test_rows_that_share_an_id_are_copies_and_a_table_may_be_empty(spark):
    text, other = _prose(7, 80), _prose(8, 80)
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (None, other + "!"), (None, None)], "doc_id long, text string")
    found = Counter((r.id, bytes(r.kept)) for r in without_repeats(docs).collect())
    assert found == {(1, b""): 3, (None, b"!"): 1, (None, b""): 1}
    assert without_repeats(docs.limit(0)).collect() == []


def test_a_long_text_is_compared_across_its_stretches(monkeypatch):
    monkeypatch.setattr(repeated_passages, "STRETCH", 700)
    text = _prose(9, 900)
    batch = pa.record_batch({"id": [1], "content": [text]})
    covered = []
    for found in repeated_passages._find_contexts(iter([batch])):
        columns = found.to_pydict()
        for start, length, copies in zip(columns["start"], columns["length"], columns["copies"], strict=True):
            assert copies == 1
            covered += range(start, start + length - WINDOW + 1)
    assert covered == list(range(len(text.encode()) - WINDOW + 1))


def _divergence(rows: list[tuple], minimum: int) -> set[tuple]:
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", small)
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    found = set()
    for lang, documents in spread.items():
        kept = [t for t, n in documents.items() if n >= minimum]

        def shares(count: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        groups = {source: count for (of, source), count in counts.items() if of == lang}
        whole = shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            mine = shares(count)
            pairs = {s: sum(abs(mine[t] - p) for t, p in shares(c).items()) for s, c in groups.items() if s != source}
            terms = {t: mine[t] - whole[t] for t in kept if count[t] and mine[t] > whole[t]}
            for part, values, last in (("pair", pairs, len(pairs)), ("term", terms, 50)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:last]
                found |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("minimum", [source_divergence.MIN_DOCUMENTS, 2])
def test_sources_differ_as_counted_by_hand(spark, folder, rows, monkeypatch, minimum):
    monkeypatch.setattr(source_divergence, "MIN_DOCUMENTS", minimum)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 2_000)
    found = [tuple(r) for r in queries.source_differences(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _divergence(rows, minimum)


def test_every_order_of_the_filters_run_step_by_step(spark, folder, rows):
    failed, seen = defaultdict(list), set()
    for doc_id, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, test in FILTERS.items() if test(text, words)} | ({"E"} if text in seen else set())
        seen.add(text)
        labelled = doc_id % 5 > 0
        failed[lang or ""].append((fails, labelled and doc_id % 2 == 1, labelled and doc_id % 3 == 0))
    want = set()
    for part, documents in failed.items():
        removals, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = documents
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                redundant = sum(name in d[0] for d in documents) - len(removed)
                left = [d for d in left if name not in d[0]]
                removals[name] += len(removed)
                losses = sum(d[1] for d in removed), sum(d[2] for d in removed)
                steps.append((part, "".join(order), step, len(left), len(removed), redundant, sum(d[0] == {name} for d in documents), *losses))
        want |= {(*s, removals[s[1][s[2] - 1]]) for s in steps}
    found = [tuple(r) for r in queries.filter_interactions(spark, folder).collect()]
    assert len(found) == len(want) == 600 * len(failed)
    assert set(found) == want


def test_audits_of_empty_tables_are_empty(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for query in (queries.document_repeats, queries.source_differences, queries.filter_interactions):
        assert query(spark, str(tmp_path)).collect() == []
