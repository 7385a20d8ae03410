"""Near-duplicate name pairs by Jaro distance, found without comparing all pairs.

Candidate generation is exact. Two strings can be within Jaro distance ``d``
only if they share at least ``tau(la, lb) = ceil((2 - 3d) * la * lb / (la + lb))``
characters (counted with multiplicity), because every Jaro match pairs equal
characters. Each string becomes a set of (character, occurrence) tokens sorted
by a global rarest-first order; by the prefix-filter argument, two sets sharing
``tau`` tokens must share a token within their first ``len - tau + 1``, and
also within any longer prefix. Every string emits one prefix per feasible
bucket of partner lengths (geometric buckets), sized by the smallest ``tau``
over that bucket, keyed by (token, own bucket, partner bucket); an equi-join
on the key yields all candidates.

Common letters make many keys meet, so each row also carries a bit signature of
its string's tokens, and the join itself tests it: a bit that ``a`` has and
``b`` lacks stands for at least one token of ``a`` that ``b`` lacks, and a close
pair has at most ``la - tau`` of those. Pairs that fail never leave the join.
The rest are scored by a vectorised UDF and kept when within ``d``.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


# Distances are compared after rounding to this many decimals, so that a true
# 0.2 computed as 0.20000000000000007 still counts as within 0.2.
DISTANCE_DECIMALS = 9


def jaro_similarity(a: str, b: str) -> float:
    """Plain Jaro similarity (no prefix bonus) of two strings, by code point.

    Characters match when equal and at most ``max(la, lb) // 2 - 1`` positions
    apart, each character of ``b`` used once, scanning ``a`` left to right and
    taking the first free match. Positions of each character of ``b`` are
    looked up instead of scanning the whole window.
    """
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(la, lb) // 2 - 1
    positions: dict[str, list[int]] = {}
    for j, ch in enumerate(b):
        positions.setdefault(ch, []).append(j)
    taken = [False] * lb
    a_hits = []
    for i, ch in enumerate(a):
        lo = i - window
        hi = i + window
        for j in positions.get(ch, ()):
            if j > hi:
                break
            if j >= lo and not taken[j]:
                taken[j] = True
                a_hits.append(ch)
                break
    m = len(a_hits)
    if m == 0:
        return 0.0
    b_hits = [b[j] for j in range(lb) if taken[j]]
    t = sum(x != y for x, y in zip(a_hits, b_hits)) / 2
    return (m / la + m / lb + (m - t) / m) / 3


@pandas_udf(DoubleType())
def jaro_distance_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([1.0 - jaro_similarity(x, y) for x, y in zip(a, b)], dtype="float64")


def _tokens(name: F.Column) -> F.Column:
    """(character, occurrence number) tokens of a string, as text."""
    chars = F.split(name, "")
    return F.transform(
        chars,
        lambda c, i: F.concat(
            c, F.lit("\u0001"), F.size(F.filter(F.slice(chars, 1, i + 1), lambda x: x == c)).cast("string")
        ),
    )


# Width of the length buckets used to key candidate pairs: lengths l with the same floor(log(l) / log(1.25)).
LENGTH_BUCKET_STEP = 1.25


def _length_bucket(length: F.Column) -> F.Column:
    return F.floor(F.log(LENGTH_BUCKET_STEP, length.cast("double")) + F.lit(1e-9)).cast("int")


def _bucket_floor(bucket: F.Column) -> F.Column:
    """A length no longer than the shortest length of ``bucket`` (one below, against rounding)."""
    return F.greatest(F.lit(1), F.floor(F.pow(F.lit(LENGTH_BUCKET_STEP), bucket)).cast("int") - F.lit(1))


def _tau(la: F.Column, lb: F.Column, coef: float) -> F.Column:
    return F.ceil(F.lit(coef) * la * lb / (la + lb) - F.lit(1e-9)).cast("int")


# Words of 64 bits in a signature; names longer than about 100 characters begin to fill them.
SIGNATURE_WORDS = 4


def _signature(token: F.Column) -> list[F.Column]:
    """Aggregates that set one bit per token of a group, over ``SIGNATURE_WORDS`` columns."""
    place = F.pmod(F.xxhash64(token), F.lit(64 * SIGNATURE_WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)
    return [
        F.bit_or(F.when(F.floor(place / 64) == word, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"sig{word}")
        for word in range(SIGNATURE_WORDS)
    ]


def _may_be_close(coef: float) -> F.Column:
    """Whether the signatures of ``a`` and ``b`` leave room for the tokens that a close pair shares."""
    tau = _tau(F.col("a.len"), F.col("b.len"), coef)

    def only_in(x: str, y: str) -> F.Column:
        words = (F.bit_count(F.col(f"{x}.sig{w}").bitwiseAND(F.bitwise_not(F.col(f"{y}.sig{w}")))) for w in range(SIGNATURE_WORDS))
        return reduce(lambda m, n: m + n, words)

    return (only_in("a", "b") <= F.col("a.len") - tau) & (only_in("b", "a") <= F.col("b.len") - tau)


def candidate_pairs(values: DataFrame, column: str, max_distance: float = 0.2) -> DataFrame:
    """Distinct (name_a, name_b) with name_a < name_b: every pair within ``max_distance``, and few others."""
    if not 0 <= max_distance < 1 / 3:
        raise ValueError("max_distance must lie in [0, 1/3) for exact candidate generation")
    coef = 2.0 - 3.0 * max_distance
    names = (
        values.select(F.col(column).alias("name"))
        .where(F.col("name").isNotNull() & (F.length("name") > 0))
        .distinct()
    )
    occurrences = names.select("name", F.explode(_tokens(F.col("name"))).alias("token"))
    # global order of tokens: rarest first, ties by the token text
    freq = occurrences.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    ranked = (
        occurrences.join(freq, "token")
        .groupBy("name")
        .agg(
            F.array_sort(F.collect_list(F.struct("freq", "token"))).alias("ordered"),
            F.count(F.lit(1)).cast("int").alias("len"),
            *_signature(F.col("token")),
        )
        .withColumn("ranks", F.transform("ordered", lambda t: t["token"]))
    )
    ratio = 1.0 - 3.0 * max_distance
    lo = F.greatest(F.lit(1), F.ceil(F.col("len") * F.lit(ratio) - F.lit(1e-9)).cast("int"))
    hi = F.floor(F.col("len") / F.lit(ratio) + F.lit(1e-9)).cast("int")
    # Partner lengths are grouped into geometric buckets; a name emits its prefix once per
    # feasible partner bucket, sized by the loosest bound in that bucket (its shortest
    # length), so the candidates still include every close pair.
    emitted = (
        ranked.withColumn("own", _length_bucket(F.col("len")))
        .withColumn("lo", lo)
        .withColumn("partner", F.explode(F.sequence(_length_bucket(lo), _length_bucket(hi))))
        .withColumn("shortest", F.greatest(F.col("lo"), _bucket_floor(F.col("partner"))))
        .withColumn("tau", _tau(F.col("len"), F.col("shortest"), coef))
        .where(F.col("tau") >= 1)
        .select(
            "name",
            "len",
            *(f"sig{word}" for word in range(SIGNATURE_WORDS)),
            "own",
            "partner",
            F.explode(F.slice("ranks", 1, F.greatest(F.col("len") - F.col("tau") + 1, F.lit(1)))).alias("rank"),
        )
    )
    same_key = (
        (F.col("a.rank") == F.col("b.rank")) & (F.col("a.own") == F.col("b.partner")) & (F.col("a.partner") == F.col("b.own"))
    )
    # most of the work is in testing the pairs that meet, and few bytes make many of them: a fixed
    # number of partitions keeps adaptive execution from putting them all into one task
    spread = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = emitted.repartition(spread, "rank", "own", "partner").alias("a")
    right = emitted.repartition(spread, "rank", "partner", "own").alias("b")
    met = left.join(right, same_key & (F.col("a.name") < F.col("b.name")) & _may_be_close(coef))
    return met.select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")).distinct()


def similar_pairs(values: DataFrame, column: str, max_distance: float = 0.2) -> DataFrame:
    """All unordered pairs of distinct values within Jaro distance ``max_distance``.

    Returns (name_a, name_b, distance) with name_a < name_b in binary order.
    """
    # Scoring is the CPU-heavy step: spread it over all shuffle partitions, which adaptive execution
    # would otherwise coalesce into a few because the rows are small. Keys in the order of the pairs'
    # own shuffle would make Spark drop this one. As the function is not called deterministic, the
    # filter stays behind it, and each pair is scored once.
    spread = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = candidate_pairs(values, column, max_distance).repartition(spread, "name_b", "name_a").select(
        "name_a", "name_b", jaro_distance_udf.asNondeterministic()("name_a", "name_b").alias("distance")
    )
    return scored.where(F.round("distance", DISTANCE_DECIMALS) <= F.lit(max_distance))
