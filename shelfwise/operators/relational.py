"""Joins that only keep or drop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _keys_of(other: DataFrame, keys: list[str], dedupe: bool) -> DataFrame:
    side = other.select(*keys)
    return side.distinct() if dedupe else side


def keep_matching(df: DataFrame, other: DataFrame, key, dedupe: bool = True) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other``, never duplicated.

    With ``dedupe`` the other side is reduced to its distinct keys first, so a
    key repeated there (a heavy reader in the ratings) is one row per map task
    before the shuffle; turn it off when the other side's keys are unique.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(_keys_of(other, keys, dedupe), keys, "left_semi")


def drop_matching(df: DataFrame, other: DataFrame, key, dedupe: bool = True) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (see ``keep_matching``)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(_keys_of(other, keys, dedupe), keys, "left_anti")
