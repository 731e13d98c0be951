"""Test edge cases of column expressions and parameter validation."""

from __future__ import annotations

import re
import unicodedata
from datetime import date, datetime

import pyarrow as pa
import pytest

from careledger import Scope
from careledger.functions.dates import (
    as_datetime,
    epoch_micros,
    format_date,
    last_month_end,
    shift_years,
    timestamp_literal,
)
from careledger.functions.text import label_rank, to_ascii_letters


def test_shift_years_from_leap_day_preserves_time(spark):
    assert spark.range(1).select(
        shift_years(timestamp_literal("2020-02-29 10:00"), -1)
    ).first()[0] == datetime(2019, 2, 28, 10)


def test_timestamp_in_session_time_zone_dst_gap_is_unchanged(spark):
    dst_gap_time = datetime(2017, 10, 15, 0, 30, 0, 7)
    df = spark.range(1).select(timestamp_literal(dst_gap_time).alias("time"))
    row = df.select(epoch_micros("time"), format_date("time")).first()
    assert tuple(row) == (1_508_027_400_000_007, "15/10/2017")


def test_to_ascii_letters_matches_unicode_decomposition(spark):
    texts = [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0x3000, 64)
    ] + ["José D'Ávila 𝐀"]
    expected = [
        re.sub("[^a-z]", "", unicodedata.normalize("NFD", text).lower())
        for text in texts
    ]
    actual_df = spark.createDataFrame(pa.table({"text": texts})).select(
        to_ascii_letters("text")
    )
    assert [row[0] for row in actual_df.collect()] == expected


def test_unlisted_and_null_labels_rank_first(spark):
    labels_df = spark.createDataFrame(pa.table({"name": ["b", "a", "c", None]}))
    assert [
        row[0] for row in labels_df.select(label_rank("name", ["a", "b"])).collect()
    ] == [2, 1, 0, 0]


@pytest.mark.parametrize(
    ("moment", "expected"),
    [("2018-12-20", date(2018, 11, 30)), ("2016-02-29", date(2016, 2, 29))],
)
def test_last_month_end(moment, expected):
    assert last_month_end(moment) == expected


def test_rejects_time_zone_offsets_and_reversed_date_ranges():
    with pytest.raises(ValueError, match="time zone"):
        as_datetime("2018-06-20T00:00+02:00")
    with pytest.raises(ValueError, match="after its end"):
        Scope("2018-06-21", date(2018, 6, 20))
