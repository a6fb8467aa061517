"""Skew-resistant operators match their built-in equivalents and spread hot keys across tasks."""

import statistics
import time
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    percentile,
    spark_partition_id,
    when,
)

from deskmetrics.operators import joins, ordered
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.operators.ordered import (
    following,
    previous,
    scan_in_order,
    total_after,
    total_before,
)
from deskmetrics.operators.quantiles import exact_percentiles
from deskmetrics.operators.series import fill_gaps
from deskmetrics.operators.tickets import with_agent
from deskmetrics.plans.dashboard.wide_table import denormalize_tickets
from deskmetrics.sources.tables import DeskCatalog
from tests.support import make_arrow_table, assert_same_rows, parse_ts, write_desk

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module", params=[1, 16], ids="{} files".format)
def skewed(spark, request, tmp_path_factory):
    """Return a skewed DataFrame: 50% key 0, 25% null keys, and 25% spread over 200 other keys."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id") % 800)
    value = when(col("id") % 7 < 2, col("id") * 37 % 101)
    range_df = spark.range(8000, numPartitions=request.param)
    table_path = str(tmp_path_factory.mktemp("skewed") / "table")
    range_df.select(key.alias("key"), "id", value.alias("value")).write.parquet(
        table_path
    )
    return spark.read.parquet(table_path)


@pytest.fixture
def largest_task_share(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    def compute_share(df) -> float:
        task_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
        return max(task_ids.value_counts().field("counts").to_pylist()) / len(task_ids)

    yield compute_share
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_salt_bucket_count_scales_with_key_frequency(skewed):
    hot_keys = joins.find_hot_keys(skewed, ["key"])
    assert set(hot_keys) == {(0,), (None,)}
    assert hot_keys[(0,)] > hot_keys[(None,)] > 2


def test_lookup_matches_left_join_and_is_balanced(spark, skewed, largest_task_share):
    lookup_df = spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    unsalted_df = skewed.join(lookup_df, "key", "left")
    salted_df = joins.lookup(skewed, lookup_df, ["key"])
    assert_same_rows(salted_df, unsalted_df)
    assert largest_task_share(salted_df) < 0.3 < 0.5 <= largest_task_share(unsalted_df)


def test_salting_right_side_hot_key_adds_no_unmatched_rows(
    spark, skewed, largest_task_share
):
    left_df = create_literal_df(spark, [(0,), (0,), (1,), (2,), (None,)], "key bigint")
    salted_df = joins.left_join_many(left_df, skewed, ["key"])
    assert_same_rows(salted_df, left_df.join(skewed, "key", "left"))
    assert largest_task_share(salted_df) < 0.4


def test_semi_and_anti_joins_are_complementary_and_balanced(
    spark, skewed, largest_task_share
):
    keys_df = create_literal_df(spark, [(None,), (1,), (1,), (2,)], "key bigint")
    is_matched = col("key").isNull() | (col("key") == 1)
    assert_same_rows(
        joins.semi_join(skewed, keys_df, ["key"]), skewed.filter(is_matched)
    )
    unmatched_df = joins.anti_join(skewed, keys_df, ["key"])
    assert_same_rows(unmatched_df, skewed.filter(~is_matched))
    assert largest_task_share(unmatched_df) < 0.4


def test_null_safe_lookup_matches_hot_null_key(spark, skewed, largest_task_share):
    lookup_df = create_literal_df(
        spark, [(None, "none"), (0, "zero")], "key bigint, name string"
    )
    joined_df = joins.lookup_null_safe(skewed, lookup_df, ["key"])
    assert dict(joined_df.groupBy("name").count().collect()) == {
        "zero": 4000,
        "none": 2000,
        None: 2000,
    }
    assert largest_task_share(joined_df) < 0.3


@pytest.fixture(scope="module")
def flooded_desk(spark, tmp_path_factory) -> DeskCatalog:
    """Write 20 files of unique tickets plus one of a single ticket's duplicates (1/3 of rows)."""
    data_dir = tmp_path_factory.mktemp("flooded")
    tickets = [
        (f"T{n}", parse_ts("2025-01-01"), None, "Chat", f"A{n % 2000}", f"M{n}")
        for n in range(20_000)
    ]
    write_desk(
        data_dir,
        agents=[(f"A{n}",) for n in range(2000)],
        members=[ticket[5:] for ticket in tickets],
        survey_responses=[(ticket[0], ticket[5], 5) for ticket in tickets],
    )
    (tickets_dir := data_dir / "support_tickets.parquet").unlink()
    tickets_dir.mkdir()
    for index, rows in enumerate(
        [*(tickets[n::20] for n in range(20)), tickets[:1] * 10_000]
    ):
        pq.write_table(
            make_arrow_table("support_tickets", rows), tickets_dir / f"{index}.parquet"
        )
    return DeskCatalog(spark, str(data_dir))


def shuffle_partially(tickets_df):
    return tickets_df.filter("agent_id != 'A1'").union(
        tickets_df.filter("agent_id = 'A1'").distinct()
    )


@pytest.mark.parametrize(
    ("joined", "samples"),
    [
        (
            lambda catalog: denormalize_tickets(
                catalog.tickets, catalog.agents, catalog.members, catalog.surveys
            ),
            2,
        ),
        (lambda catalog: with_agent(catalog.tickets, catalog.agents, "team"), 1),
        (
            lambda catalog: with_agent(
                shuffle_partially(catalog.tickets), catalog.agents, "team"
            ),
            1,
        ),
    ],
)
def test_duplicates_in_one_file_are_balanced_across_join_tasks(
    spark, flooded_desk, joined, samples
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df_class = type(spark.range(1))
    with mock.patch.object(
        df_class, "sample", autospec=True, side_effect=df_class.sample
    ) as sample_spy:
        joined_df = joined(DeskCatalog(session, flooded_desk.data_dir))
    rows_per_task = Counter(
        joined_df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert (rows_per_task.total(), len(rows_per_task), sample_spy.call_count) == (
        30_000,
        32,
        samples,
    )
    assert max(rows_per_task.values()) < 2 * statistics.median(rows_per_task.values())


def test_two_sided_salting_with_empty_buckets_emits_each_pair_once(spark):
    left_df = create_literal_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, l string"
    )
    right_df = create_literal_df(
        spark, [(1, "x"), (1, "y"), (None, "z")], "key int, r string"
    )
    salted_df = joins.salted_left_join(
        left_df, right_df, ["key"], {(1,): 5, (2,): 3}, {(1,): 7}
    )
    assert_same_rows(salted_df, left_df.join(right_df, "key", "left"))


def test_ordered_scans_match_window_functions_and_are_balanced(
    skewed, largest_task_share
):
    # A long run of nulls forces values to propagate across range partitions.
    df = skewed.withColumn("value", when(~col("id").between(2000, 5000), col("value")))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = preceding_window.orderBy(desc("id"))
    windowed_df = df.withColumns(
        {
            "a": coalesce(F.sum("value").over(preceding_window), lit(0)),
            "b": coalesce(F.sum("value").over(following_window), lit(0)),
            "c": last("value", ignorenulls=True).over(preceding_window),
            "d": last("value", ignorenulls=True).over(following_window),
        }
    )
    scans = {"a": total_before, "b": total_after, "c": previous, "d": following}
    scanned_df = scan_in_order(
        df, ["key"], ["id"], **{name: scan("value") for name, scan in scans.items()}
    )
    assert_same_rows(scanned_df, windowed_df)
    assert largest_task_share(scanned_df) < 0.3 < 0.5 <= largest_task_share(windowed_df)


def test_scan_with_max_split_points_is_planned_quickly(skewed, monkeypatch):
    monkeypatch.setattr(ordered, "CUTS_PER_TASK", ordered.MAX_SPLIT_POINTS)
    numbered_df = scan_in_order(skewed, ["key"], ["id"], position=total_before(lit(1)))
    start_time = time.monotonic()
    assert numbered_df.filter("key = 0 AND id = 2 * position").count() == 4000
    assert time.monotonic() - start_time < 60


def test_exact_percentiles_match_builtin_aggregate(skewed):
    percentiles = (0, 50, 99, 100)
    expected_df = (
        skewed.filter("value IS NOT NULL")
        .groupBy("key")
        .agg(
            count("*").alias("count"),
            *(percentile("value", p / 100).alias(f"p{p}") for p in percentiles),
            F.max("value").alias("max"),
        )
    )
    assert_same_rows(
        exact_percentiles(skewed, ["key"], "value", percentiles), expected_df
    )


def test_fill_gaps_includes_both_bounds(spark):
    counts_df = create_literal_df(
        spark, [(None, 2, 5), (None, 4, 6)], "key string, step int, n int"
    )
    filled_df = fill_gaps(counts_df, ["key"], "step", lit(1), lit(5))
    assert_same_rows(
        filled_df,
        [(None, 1, 0), (None, 2, 5), (None, 3, 0), (None, 4, 6), (None, 5, 0)],
    )
