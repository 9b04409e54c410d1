"""Lookup joins with salting for skewed keys and Bloom pre-filtering for low match rates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil, log2
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import estimated_size, union_all
from forumlake.session import get_shuffle_partitions

# Column names shared by both sides, or a mapping from lookup key column to left-side expression.
JoinKeys = Sequence[str] | Mapping[str, Column]

# Maps a salt count to the hashes of the hot keys that are spread over that many salts.
HotKeys = Mapping[int, Sequence[int]]

SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 8

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
MAX_FILTER_WORDS = 1 << 22
KEYS_PER_FILTER_WORD = 6

_SALT = "_salt"


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str,
    *,
    where: Column | None = None,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join to ``lookup``, preserving column order and appending the lookup's non-key columns.

    ``where`` is an additional join condition that may reference columns from both sides.
    """
    keys = _normalize_join_keys(on)
    lookup_aliases = {name: f"_lookup_{name}" for name in keys}
    equals = F.equal_null if nulls_equal else lambda a, b: a == b
    conditions = [
        equals(expr, F.col(lookup_aliases[name])) for name, expr in keys.items()
    ]
    conditions += [] if where is None else [where]
    return rows.join(lookup.withColumnsRenamed(lookup_aliases), conditions, how).drop(
        *lookup_aliases.values()
    )


def join_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str,
    *,
    where: Column | None = None,
    unique_by: Sequence[str | Column] = ("id",),
    source: DataFrame | None = None,
    find_hot: Callable[[], HotKeys] | None = None,
    nulls_equal: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti ``join_lookup``, salting hot keys to mitigate skew.

    If Spark will broadcast the lookup, there is no shuffle and salting is skipped. Otherwise,
    rows with hot keys are salted and the matching lookup rows are replicated for every salt.
    Sampling only selects the keys to salt, so the result is exact. Pass ``source`` to sample a
    cheaper upstream table, or ``find_hot`` to share one sample between joins.

    The salt is a hash of the ``unique_by`` columns. If there are none, it is the Spark partition
    ID, which also spreads exact duplicates. Both are deterministic across task retries.
    """
    keys, hot_key_hashes = _normalize_join_keys(on), {}
    if not fits_broadcast(lookup):
        hot_key_hashes = (
            find_hot()
            if find_hot
            else hot_keys(rows if source is None else source, keys)
        )
    if not hot_key_hashes:
        return join_lookup(
            rows, lookup, keys, how, where=where, nulls_equal=nulls_equal
        )

    def get_salt_count(*key_exprs: Column) -> Column:
        key_hash = F.xxhash64(*key_exprs)
        return F.coalesce(
            *(F.when(key_hash.isin(hashes), n) for n, hashes in hot_key_hashes.items()),
            F.lit(1),
        )

    salt_source = F.hash(*unique_by) if unique_by else F.spark_partition_id()
    # Cast lookup keys to the left-side types, since equal values of different types hash differently.
    key_types = (dtype for _, dtype in rows.select(*keys.values()).dtypes)
    lookup_keys = (
        F.col(name).try_cast(dtype) for name, dtype in zip(keys, key_types, strict=True)
    )
    return join_lookup(
        rows.withColumn(_SALT, F.pmod(salt_source, get_salt_count(*keys.values()))),
        lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), get_salt_count(*lookup_keys) - 1))
        ),
        {**keys, _SALT: F.col(_SALT)},
        how,
        where=where,
        nulls_equal=nulls_equal,
    ).drop(_SALT)


def join_few_matches(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, **options: Any
) -> DataFrame:
    """Run ``join_hot_keys`` when most rows have no match in ``lookup``, a materialized table.

    Rows whose first join key is definitely absent from the lookup bypass the join and its shuffle.
    """
    if fits_broadcast(lookup):
        return join_hot_keys(rows, lookup, on, how, **options)
    candidate_df, unmatched_df = split_by_bloom(rows, on[0], lookup.select(on[0]))
    joined_df = join_hot_keys(candidate_df, lookup, on, how, **options)
    return (
        union_all([joined_df, unmatched_df])
        if how.endswith(("left", "anti"))
        else joined_df
    )


def hot_keys(rows: DataFrame, *keys: JoinKeys) -> HotKeys:
    """Sample once to find values of any of ``keys`` that would fill half a shuffle partition.

    Each join key has at most two such values per partition. Salts are allocated in proportion to
    row count, so replication adds a bounded number of rows to a lookup.
    """
    key_hashes = F.array(
        *(F.xxhash64(*_normalize_join_keys(key).values()) for key in keys)
    ).alias("keys")
    sample_df = rows.select(key_hashes).sample(SAMPLE_FRACTION, seed=0)
    key_counts = sample_df.select(F.explode("keys").alias("key")).rollup("key").count()
    return _allocate_salts(key_counts, len(keys))


def counted_hot_keys(counts: DataFrame, on: JoinKeys, count: str) -> HotKeys:
    """Find hot keys from a materialized table of per-key counts, without sampling or shuffling."""
    key_counts = counts.select(
        F.xxhash64(*_normalize_join_keys(on).values()), count
    ).toDF("key", "count")
    total_df = key_counts.agg(F.zeroifnull(F.sum("count")).alias("count"))
    return _allocate_salts(union_all([key_counts, total_df]), 1)


def filter_by_bloom(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the candidate rows of ``split_by_bloom``, the only ones an inner or semi join needs."""
    return split_by_bloom(rows, column, keys)[0]


def split_by_bloom(
    rows: DataFrame, column: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, by whether ``column`` may be in ``keys``.

    Returns candidates and definite non-matches; only the candidates need to be joined. ``keys`` is
    one column of a materialized table, and nulls match each other. If it is too large to broadcast,
    a bounded Bloom filter is used instead; if it is too large for that, all rows are candidates.
    """
    probe_key = F.col(column)
    build_key = F.col("_key")
    keys = keys.toDF("_key").select(
        build_key.try_cast(dict(rows.dtypes)[column]).alias("_key")
    )
    if fits_broadcast(keys):
        might_match = probe_key.eqNullSafe(build_key)
    elif (
        required_words := keys.count() // KEYS_PER_FILTER_WORD + 1
    ) > 8 * MAX_FILTER_WORDS:
        return rows, rows.where(F.lit(False))
    else:
        num_words = min(required_words, MAX_FILTER_WORDS)
        word_index, mask = _get_bloom_word_and_mask(build_key, num_words)
        keys = F.broadcast(
            keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        word_index, mask = _get_bloom_word_and_mask(probe_key, num_words)
        might_match = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
    return rows.join(keys, might_match, "left_semi"), rows.join(
        keys, might_match, "left_anti"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return estimated_size(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, Column]:
    return on if isinstance(on, Mapping) else {name: F.col(name) for name in on}


def _allocate_salts(key_counts: DataFrame, keys_per_row: int) -> HotKeys:
    """Allocate salts from the ``count`` of each hashed ``key``; the null key holds the total."""
    num_partitions = get_shuffle_partitions(key_counts.sparkSession)
    top_keys = key_counts.orderBy(F.desc("count"), "key").take(
        2 * num_partitions * keys_per_row + 1
    )
    counts = dict(top_keys)
    rows_per_partition = counts.pop(None, 0) / keys_per_row / num_partitions
    hot_key_hashes: dict[int, list[int]] = {}
    for key_hash, count in counts.items():
        if count >= max(rows_per_partition / 2, 2):
            num_salts = 2 ** ceil(
                log2(count / rows_per_partition * SALTS_PER_PARTITION)
            )
            hot_key_hashes.setdefault(num_salts, []).append(key_hash)
    return hot_key_hashes


def _get_bloom_word_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of the three bits it sets."""
    key_hash = F.xxhash64(key)
    shifts = (F.shiftrightunsigned(key_hash, 58 - 6 * i).cast("int") for i in range(3))
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.expr("1L"), shift) for shift in shifts
    )
    return F.pmod(key_hash, num_words), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
