"""Deterministic train/test splits and samples, based on a seeded hash of a unique key."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    struct,
    substring,
    try_divide,
    try_element_at,
)

from plumbline.functions import sql
from plumbline.functions.columns import column
from plumbline.functions.hashing import key_digest, key_hash

TEST_FRACTION = Fraction(1, 5)

_DIGEST_DIGITS = 32
_INITIAL_PREFIX_DIGITS = 2
# Each later scan adds this many prefix digits, so it returns at most 16^4 counts per stratum.
_PREFIX_STEP_DIGITS = 4
# Sorts after every hexadecimal digit.
_HEX_UPPER_BOUND = "g"


def stratum_quotas(sizes: Mapping[int, int], test_fraction: Fraction) -> dict[int, int]:
    """Allocate ``ceil(test_fraction * N)`` test rows to strata by the largest remainder method.

    Ties are broken in favour of the lower stratum ID.
    """
    total = sum(sizes.values())
    n_test = math.ceil(total * test_fraction)
    quotas = {stratum: n * n_test // total for stratum, n in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sizes[stratum] * n_test % total), stratum)
    )
    for stratum in by_remainder[: n_test - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def split_by_strata(
    df: DataFrame,
    key: str,
    stratum_col: str,
    seed: int,
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Add ``is_test``, filling each stratum's exact quota with its smallest-digest rows.

    ``stratum_col`` must hold non-null, low-cardinality integer IDs. Ranking a stratum would move
    all its rows into one task. Instead, counts per digest prefix narrow down the cutoff digest
    that fills its quota. The split is then a comparison with that constant, so no rows are shuffled.
    """
    digest = key_digest(key, seed)
    stratum_id = column(stratum_col)
    counts = _prefix_counts(
        df, stratum_id, substring(digest, 1, _INITIAL_PREFIX_DIGITS)
    )
    remaining = stratum_quotas(
        {s: sum(prefixes.values()) for s, prefixes in counts.items()}, test_fraction
    )
    if not counts:
        return df.withColumn("is_test", lit(False))

    cutoffs = dict.fromkeys(counts, "")
    while counts:
        boundary_prefixes, prefix_lengths = {}, {}
        for s, prefixes in counts.items():
            for prefix, n in sorted(prefixes.items()):
                if remaining[s] <= 0:
                    break
                if n > remaining[s] and len(prefix) < _DIGEST_DIGITS:
                    is_small = n <= 16**_PREFIX_STEP_DIGITS
                    boundary_prefixes[s] = prefix
                    prefix_lengths[s] = (
                        _DIGEST_DIGITS
                        if is_small
                        else len(prefix) + _PREFIX_STEP_DIGITS
                    )
                    break
                remaining[s] -= n
                cutoffs[s] = prefix + _HEX_UPPER_BOUND
        if not boundary_prefixes:
            break
        boundary_df = df.where(
            digest.startswith(_lookup_by_stratum(stratum_id, boundary_prefixes))
        )
        longer_prefix = substring(
            digest, lit(1), _lookup_by_stratum(stratum_id, prefix_lengths)
        )
        counts = _prefix_counts(boundary_df, stratum_id, longer_prefix)
    return df.withColumn("is_test", digest < _lookup_by_stratum(stratum_id, cutoffs))


def split_by_key(
    df: DataFrame, key: str, seed: int, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add ``is_test`` from the key hash alone, so assignments stay stable as the table changes.

    This needs no scan of the data, but ``test_fraction`` is only met in expectation.
    """
    hash_bucket = pmod(key_hash(key, seed), lit(test_fraction.denominator))
    return df.withColumn("is_test", hash_bucket < test_fraction.numerator)


def sample_by_key(df: DataFrame, key: str, seed: int | str, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest digests. Each task emits only its local top-k."""
    hashed_df = df.withColumn("_digest", key_digest(key, seed))
    return hashed_df.orderBy("_digest").limit(size).drop("_digest")


def explode_segments(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one row per non-null ``dimension``, with its value as ``segment``."""
    segments = [
        struct(
            lit(name).alias("dimension"), column(name).cast("string").alias("segment")
        )
        for name in dimensions
    ]
    return df.select("*", inline(array(*segments))).where("segment IS NOT NULL")


def side_balance(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each segment's train and test row counts and its fraction of each split."""
    is_test = col("is_test")
    counts = count_if(~is_test).alias("n_train"), count_if(is_test).alias("n_test")
    total_train, total_test = df.agg(*counts).first()
    return (
        explode_segments(df, dimensions)
        .groupBy("dimension", "segment")
        .agg(*counts)
        .withColumn("train_share", try_divide("n_train", lit(total_train)))
        .withColumn("test_share", try_divide("n_test", lit(total_test)))
    )


def _prefix_counts(
    df: DataFrame, stratum: Column, prefix: Column
) -> dict[int, dict[str, int]]:
    counts: dict[int, dict[str, int]] = defaultdict(dict)
    for stratum_id, prefix_value, n in df.groupBy(stratum, prefix).count().collect():
        counts[stratum_id][prefix_value] = n
    return counts


def _lookup_by_stratum(stratum: Column, constants: Mapping[int, str | int]) -> Column:
    """Look up the stratum in a map. CASE WHEN would repeat its expression in every branch."""
    entries = ", ".join(
        f"{s}L, {sql.literal(value)}" for s, value in sorted(constants.items())
    )
    return try_element_at(expr(f"map({entries})"), stratum)
