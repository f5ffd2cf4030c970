"""Helpers for joining wide rows, such as full document texts, with a narrow lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clickloom.operators.skew import find_hot_keys, key_hash
from clickloom.workspace import materialize

# With a few numeric columns per row, this is tens of megabytes per executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_join_if_small(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, broadcasting ``narrow_df`` if it is small enough, to avoid shuffling the wide rows.

    This counts ``narrow_df``, so it should be materialized. Above ``MAX_BROADCAST_ROWS``, both sides are shuffled.
    """
    return wide_df.join(
        broadcast(narrow_df) if narrow_df.count() <= MAX_BROADCAST_ROWS else narrow_df,
        key,
        how,
    )


def skew_aware_left_join(
    wide_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per key, without shuffling wide rows with hot keys.

    Only the lookup rows for hot keys are broadcast, and :func:`find_hot_keys` bounds their number. Unlike a salt
    derived from column values, this also handles skew from identical rows and preserves column pruning.
    """
    keys, hot_key_hashes = list(keys), find_hot_keys(wide_df.select(*keys), keys)
    if not hot_key_hashes:
        return wide_df.join(lookup_df, keys, "left")
    is_hot = key_hash(keys).isin(hot_key_hashes)
    lookup_df = materialize(lookup_df, "lookup")
    hot_joined_df = wide_df.where(is_hot).join(
        broadcast(lookup_df.where(is_hot)), keys, "left"
    )
    return wide_df.where(~is_hot).join(lookup_df, keys, "left").union(hot_joined_df)
