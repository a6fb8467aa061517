"""Test that building and replacing the wide table minimizes shuffling of ticket rows."""

import pytest

from deskmetrics.operators import bloom
from deskmetrics.operators.joins import semi_join, anti_join
from deskmetrics.plans.dashboard.wide_table import (
    wide_table_publish,
    denormalize_tickets,
)
from tests.support import assert_same_rows, parse_ts

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_sparse_semi_and_anti_joins_are_exact_when_bloom_filter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    df = spark.range(2000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    keys_df = spark.range(0, 1000, 7).selectExpr("nullif(id, 0) AS key")
    match_condition = "coalesce(key, 0) % 7 = 0"
    assert_same_rows(
        semi_join(df, keys_df, ["key"], sparse=True), df.filter(match_condition)
    )
    unmatched_df = df.filter(f"NOT ({match_condition})")
    assert_same_rows(anti_join(df, keys_df, ["key"], sparse=True), unmatched_df)
