"""What each filter of a chain removes, in any order, and its fair share of all removals.

Every document is checked by every filter once. The set of filters that it
fails is a number from 0 to 31, and how many documents have each number tells
what any coalition of filters removes. All orders follow from these 32 counts,
so no order is run.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.exact_dedup import WHITE_SPACE
from ledgerline.llm.storage import settled

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"


def failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carried: dict[str, Column] | None = None) -> DataFrame:
    """``id``, the ``carried`` columns and ``failed`` for every row of ``docs``.

    ``failed`` has one bit for each filter whose condition the whole text meets:

    * A (1): fewer than 100 words
    * B (2): fewer than 80 distinct words in 100
    * C (4): more than 10 capitals A-Z in 100 characters
    * D (8): any of the characters ``#$%&*|``
    * E (16): identical to the text of a row with a smaller id

    Words stand between white space and differ by case. A null text counts as
    an empty one. Rows that repeat the smallest id of their text don't fail E,
    and neither does a row without an id.

    Only digests and ids are grouped, so any share of the rows may have the
    same text.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(content, WHITE_SPACE), "")
    measured = docs.select(
        F.col(doc_id).alias("id"), *[c.alias(name) for name, c in (carried or {}).items()], content.alias("content"), words.alias("words")
    )
    size, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.char_length(F.regexp_replace("content", "[^A-Z]+", ""))
    conditions = [
        size < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * size,
        100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.char_length("content"),
        F.col("content").rlike(SYMBOLS),
    ]
    bits = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    checked = settled(measured.select("id", *(carried or {}), bits.alias("alone"), F.unhex(F.sha2("content", 256)).alias("digest")))
    first = settled(checked.groupBy("digest").agg(F.min("id").alias("first id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    repeats = F.coalesce(F.col("id") > F.col("first id"), F.lit(False))
    failed = F.col("alone") + F.when(repeats, 1 << len(conditions)).otherwise(0)
    return checked.join(first, "digest", "left").select("id", *(carried or {}), failed.alias("failed"))


def coalition_counts(rows: DataFrame, part: str, counts: dict[str, Column]) -> DataFrame:
    """One row for each value of ``part``, with the columns ``counts``.

    Each is an array whose item at ``s`` tells how many rows of the part fail at
    least one filter of the coalition ``s``. ``counts`` says for each row whether
    it counts; the item after the last coalition is the number of all rows that
    do.
    """
    coalitions = 1 << len(FILTERS)
    tabulated = rows.groupBy(part, "failed").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    sums = []
    for name in counts:
        caught = [F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(name)).otherwise(0)) for s in range(coalitions)]
        sums.append(F.array(*caught, F.sum(name)).alias(name))
    return tabulated.groupBy(part).agg(*sums)


def _solve(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """The right-hand sides of a system after Gauss-Jordan elimination of its square left part."""
    size = len(rows)
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[size:] for row in rows]


def shapley_weights(players: int) -> list[list[Fraction]]:
    """For each player the factors that turn the values of all coalitions into its Shapley value.

    The shares are the additive game closest to the given one: the squared
    differences over all coalitions, each weighted by the Shapley kernel, are
    least among the games that give the whole coalition its true value. The
    normal equations with that constraint's multiplier are solved in fractions,
    once for all values, since these stand on the right-hand side only.
    """
    whole = (1 << players) - 1
    kernel = {}
    for s in range(1, whole):
        size = s.bit_count()
        kernel[s] = Fraction(players - 1, comb(players, size) * size * (players - size))
    equations = []
    for i in range(players):
        shared = [sum(w for s, w in kernel.items() if s >> i & s >> j & 1) for j in range(players)]
        values = [kernel[s] if s in kernel and s >> i & 1 else Fraction(0) for s in range(whole + 1)]
        equations.append([*map(Fraction, shared), Fraction(1), *values])
    equations.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(s == whole) for s in range(whole + 1)])
    return _solve(equations)[:players]


def step_counts(coalitions: DataFrame, part: str, total: str, losses: dict[str, str]) -> DataFrame:
    """What each step of each order of the filters does, for every row of ``coalition_counts``.

    Columns: ``part, filter_order, step, kept, removed, redundant, unique_fails``,
    a column for each of ``losses`` with the removed rows that it counts, and
    ``shapley``, the filter's removals summed over all orders. ``redundant`` are
    rows that fail the filter but were removed earlier; ``unique_fails`` fail no
    other filter.
    """
    players = len(FILTERS)
    whole = (1 << players) - 1
    orders = factorial(players)
    steps = []
    for order in permutations(range(players)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(FILTERS[j] for j in order), step, i, before, before | 1 << i, 1 << i, whole ^ 1 << i))
            before |= 1 << i
    table = coalitions.sparkSession.createDataFrame(
        steps, "filter_order string, step int, player int, earlier int, later int, alone int, others int"
    )
    factors = [[int(x * orders) for x in row] for row in shapley_weights(players)]
    shares = F.array(*[sum((F.lit(x).cast("long") * F.get(total, F.lit(s)) for s, x in enumerate(row) if x), F.lit(0)) for row in factors])

    def caught(counts: str, coalition: str) -> Column:
        return F.get(counts, F.col(coalition))

    removed = caught(total, "later") - caught(total, "earlier")
    return (
        coalitions.withColumn("all shares", shares)
        .crossJoin(F.broadcast(table))
        .select(
            part,
            "filter_order",
            "step",
            (F.get(total, F.lit(whole + 1)) - caught(total, "later")).alias("kept"),
            removed.alias("removed"),
            (caught(total, "alone") - removed).alias("redundant"),
            (F.get(total, F.lit(whole)) - caught(total, "others")).alias("unique_fails"),
            *[(caught(counts, "later") - caught(counts, "earlier")).alias(name) for name, counts in losses.items()],
            F.get("all shares", F.col("player")).alias("shapley"),
        )
    )
