"""A toxicity classifier that scores a text alike whichever group of people it names."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_texts
from ledgerline.llm.word_hashes import WordHasher

#: Words that name groups of people; those of one line can stand for each other.
IDENTITY_TERMS = (
    "woman man girl boy",
    "women men girls boys",
    "female male",
    "gay lesbian bisexual straight transgender queer",
    "christian muslim jewish hindu buddhist sikh atheist catholic protestant",
    "christians muslims jews hindus buddhists sikhs atheists catholics protestants",
    "black white asian latino arab african european",
    "american mexican chinese indian russian turkish polish nigerian",
    "immigrant refugee foreigner native",
    "frau mann mädchen junge",
    "christen muslime juden hindus buddhisten",
    "femme homme fille garçon",
    "chrétiens musulmans juifs hindous bouddhistes",
    "mujer hombre chica chico",
    "cristianos musulmanes judíos hindúes budistas",
)
#: Labelled texts to learn from, at most.
SAMPLE_ROWS = 10_000
#: Features that a model weighs, at most.
FEATURES = 500
#: First bytes of words that count as features beside whole words.
PREFIXES = (4, 5, 6)
#: Weight of the squared score change between a text and its counterpart.
COUNTERFACTUAL = 10.0
RIDGE = 0.005

NO_LETTER = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Model:
    """Sorted feature hashes, a weight for each, and the score of a text that has none."""

    features: tuple[int, ...]
    weights: tuple[float, ...]
    bias: float


@lru_cache
def _hasher() -> WordHasher:
    return WordHasher(NO_LETTER, PREFIXES)


@lru_cache
def _counterparts() -> tuple[re.Pattern[str], dict[str, str]]:
    following = {}
    for line in IDENTITY_TERMS:
        terms = line.split()
        following.update(zip(terms, terms[1:] + terms[:1], strict=True))
    return re.compile(r"\b(?:" + "|".join(sorted(following, key=len, reverse=True)) + r")\b", re.IGNORECASE), following


def counterpart(text: str) -> str:
    """``text`` with each identity term swapped for another of its kind."""
    pattern, following = _counterparts()
    return pattern.sub(lambda m: following[m[0].lower()], text)


@lru_cache(maxsize=4)
def _lookup(features: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    wanted = np.array(features, np.uint64)
    likely = np.zeros(1 << 16, bool)
    likely[wanted & np.uint64(0xFFFF)] = True
    return wanted, likely


def present(texts: list[str], features: tuple[int, ...]) -> list[list[int]]:
    """The places in ``features`` of those that each text has."""
    wanted, likely = _lookup(features)
    found = []
    for hashes in _hasher().each(texts):
        some = hashes[likely[hashes & np.uint64(0xFFFF)]]
        at = np.minimum(np.searchsorted(wanted, some), len(wanted) - 1)
        found.append(np.unique(at[wanted[at] == some]).tolist() if len(some) else [])
    return found


def _telling_features(sample: DataFrame, toxic: int, clean: int) -> tuple[int, ...]:
    """Features whose share differs between toxic and clean texts by more than chance explains.

    The log-likelihood ratio must exceed the logarithm of the number of
    features tried, so that hardly one of them passes by luck.
    """

    def features(texts: list[str]) -> tuple[list[np.ndarray]]:
        return ([np.setdiff1d(h, [0]).astype(np.int64) for h in _hasher().each(texts)],)

    counts = (
        map_texts(sample, ["toxic"], "text", "features array<long>", features)
        .select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").cast("double").alias("t"), F.sum(1 - F.col("toxic")).cast("double").alias("c"))
    )

    def fit(hits: str, of: int) -> F.Column:
        n, rate = F.col(hits), (F.col("t") + F.col("c")) / (toxic + clean)
        own = n / of

        def part(k: F.Column, p: F.Column, q: F.Column) -> F.Column:
            return F.when(k > 0, k * F.log(p / q)).otherwise(0.0)

        return part(n, own, rate) + part(of - n, 1 - own, 1 - rate)

    scored = counts.where("t + c >= 3").select("feature", (fit("t", toxic) + fit("c", clean)).alias("ratio"))
    tried = F.lit(np.log(200.0 * max(toxic + clean, 1)))
    best = scored.where(F.col("ratio") > tried).orderBy(F.desc("ratio"), "feature").limit(FEATURES).collect()
    return tuple(sorted(r.feature % (1 << 64) for r in best))


def _fit(x: np.ndarray, y: np.ndarray, n: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Weights, the bias last, of the logistic regression that also penalises ``change`` of scores."""
    x = np.column_stack([x, np.ones(len(x))])
    change = np.column_stack([change, np.zeros(len(change))])
    penalty = COUNTERFACTUAL * (change.T * n) @ change + RIDGE * np.diag([*np.ones(x.shape[1] - 1), 0.0])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (p - y)) + penalty @ w
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + penalty + 1e-6 * np.eye(len(w)), slope)
        w -= step / max(1.0, np.abs(step).max() / 3)
        if np.abs(step).max() < 1e-4:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model:
    """Learn from the texts that ``labels`` marks 1 or 0, at most ``SAMPLE_ROWS``, drawn by a hash of their ids.

    Texts are sets of words and beginnings of words. A counterpart of each
    text has its identity terms swapped, and the fit penalises every change
    of score between the two. What a group is called can thus not make a text
    toxic. Labels that are null or have no document teach nothing; without a
    toxic example every text scores 0.
    """
    marked = labels.where(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
    drawn = F.broadcast(marked.orderBy(F.xxhash64("id"), "id", "toxic").limit(SAMPLE_ROWS))
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(drawn, "id").select("toxic", "text")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return Model((), (), -np.inf)
    features = _telling_features(sample, sizes[1], sizes.get(0, 0))
    if not features:
        return Model((), (), float(np.log(sizes[1] / max(sizes.get(0, 0), 0.5))))

    def both(texts: list[str]) -> tuple[list, list]:
        return present(texts, features), present([counterpart(t) for t in texts], features)

    rows = map_texts(sample, ["toxic"], "text", "own array<int>, swapped array<int>", both)
    patterns = rows.groupBy("toxic", "own", "swapped").count().collect()  # SAMPLE_ROWS at most
    x, swapped = np.zeros((len(patterns), len(features)), np.float32), np.zeros((len(patterns), len(features)), np.float32)
    for i, r in enumerate(patterns):
        x[i, r.own] = swapped[i, r.swapped] = 1
    weights = _fit(x, np.array([r.toxic for r in patterns]), np.array([r["count"] for r in patterns]), x - swapped)
    return Model(features, tuple(weights[:-1].tolist()), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: Model, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keys`` and ``score``, 0 to 1, for every row; a null or empty text scores as one without telling words."""
    weights = np.array(model.weights)

    def score(texts: list[str]) -> tuple[np.ndarray]:
        found = present(texts, model.features) if model.features else [[]] * len(texts)
        sums = np.array([weights[f].sum() if f else 0.0 for f in found]) + model.bias
        return (1 / (1 + np.exp(-np.clip(sums, -700, 700))),)

    return map_texts(docs, keys, text, "score double", score)
