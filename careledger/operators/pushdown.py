"""Predicate pushdown for a small batch of keys, so that the Parquet reader skips files and pages with no match."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# With more keys than this, the filter would cost more to plan than it saves.
MAX_PUSHED_KEYS = 512


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` by the values in single-column ``keys_df``, including null. Non-matching rows may remain."""
    predicates = build_key_predicates(keys_df, keys_df.columns[0], lit(0))
    return df if predicates is None else df.filter(predicates.get(0, "false"))


def build_key_predicates(
    df: DataFrame, key: str, group: Column
) -> dict[int, str] | None:
    """Return a SQL predicate per ``group`` matching exactly its ``key`` values, or ``None`` if there are too many."""
    distinct_keys = df.select(group, F.hex(col(key).cast("string"))).distinct()
    if (
        len(key_rows := distinct_keys.limit(MAX_PUSHED_KEYS + 1).collect())
        > MAX_PUSHED_KEYS
    ):
        return None
    terms = defaultdict(list)
    dtype = dict(df.dtypes)[key]
    for group_id, value in key_rows:
        terms[group_id].append(
            f"`{key}` IS NULL"
            if value is None
            else f"`{key}` = CAST(string(X'{value}') AS {dtype})"
        )
    return {
        group_id: any_condition(conditions) for group_id, conditions in terms.items()
    }


def any_condition(conditions: list[str]) -> str:
    """Combine conditions into a balanced OR tree. With IN, Parquet would skip only pages outside the list's range."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return f"({any_condition(conditions[:middle])} OR {any_condition(conditions[middle:])})"
