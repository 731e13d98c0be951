"""Predicates and conditional aggregates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nanvl, percentile, when


def is_live() -> Column:
    """Return whether a row is live, i.e. not voided (soft-deleted)."""
    return col("voided") == 0


def is_encounter_type(*encounter_types: int) -> Column:
    """Return whether an encounter has one of the given types."""
    return col("encounter_type").isin(*encounter_types)


def matches_concept(concept_id: int, *coded_values: int) -> Column:
    """Return whether an observation matches ``concept_id`` and, if any are given, one of ``coded_values``."""
    has_concept = col("concept_id") == concept_id
    return (
        has_concept & col("value_coded").isin(*coded_values)
        if coded_values
        else has_concept
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def holds(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return nanvl(column, lit(None).cast("double"))


def sum_if(condition: Column, weight_col: str) -> Column:
    """Sum ``weight_col`` over the rows that match the condition, returning 0 if none match."""
    return F.sum(when(condition, col(weight_col)).otherwise(0))


def histogram_median(value_col: Column | str, frequency_col: str) -> Column:
    """Compute the exact median from pre-aggregated value counts.

    The aggregate keeps one counter per distinct value, so use it only for low-cardinality values such as day counts.
    """
    return percentile(value_col, 0.5, col(frequency_col))
