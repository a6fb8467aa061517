"""Validate samples, sketches and statistical estimates against exact or brute-force results."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, make_dt_interval, substring

from deskmetrics.plans.members import reach
from deskmetrics.plans.satisfaction import ratings, response
from deskmetrics.plans.sla.resolution_times import (
    approx_resolution_percentiles,
    compute_approx_percentiles,
)
from deskmetrics.plans.workforce.performance import (
    sample_tickets_for_review,
    quality_review_sample,
)
from deskmetrics.sources.synthetic import generate_agents, generate_tickets
from deskmetrics.sources.tables import DeskCatalog
from tests.support import (
    to_sorted_tuples,
    assert_same_rows,
    read_rows,
    recorded_plans,
    run_sql,
)

TICKETS_SQL = """
    (SELECT DISTINCT *, date_trunc('month', created_at)::DATE AS month FROM support_tickets)
    LEFT JOIN agents USING (agent_id)
    LEFT JOIN members USING (member_id)
"""
VALID_SURVEYS_SQL = "(FROM survey_responses WHERE csat_rating BETWEEN 1 AND 5) USING (ticket_id, member_id)"


@pytest.fixture(params=["medium_desk", "odd_desk"])
def desk(request) -> str:
    return request.getfixturevalue(request.param)


def test_survey_sample_preserves_rate_per_channel_and_month(spark, desk):
    invited_ids = [
        row.ticket_id for row in response.survey_invite_sample(spark, desk).collect()
    ]
    assert len(invited_ids) == len(set(invited_ids))
    query = f"SELECT list(ticket_id) FROM {TICKETS_SQL} GROUP BY GROUPING SETS ((), channel, month)"
    for (ids,) in to_sorted_tuples(run_sql(query, desk)):
        assert (
            abs(len(set(ids) & set(invited_ids)) - 0.8 * len(ids))
            <= 2 * math.sqrt(len(ids)) + 1
        )

    low_rate_df = response.sample_tickets_for_survey(
        DeskCatalog(spark, desk).tickets.repartition(5), rate=0.3
    )
    assert {row.ticket_id for row in low_rate_df.collect()} < set(invited_ids)


def test_review_sample_fills_each_stratum_and_is_deterministic(spark, desk):
    sample = to_sorted_tuples(quality_review_sample(spark, desk))
    query = f"""
        SELECT agent_id, month, list(ticket_id ORDER BY created_at) FROM {TICKETS_SQL}
        WHERE agent_id IS NOT NULL AND closed_at IS NOT NULL GROUP BY ALL
    """
    eligible = {
        (agent, month): ids
        for agent, month, ids in to_sorted_tuples(run_sql(query, desk))
    }
    expected = [
        (*key, n, len(ids))
        for key, ids in eligible.items()
        for n in (1, 2, 3)[: len(ids)]
    ]
    assert_same_rows([(*row[:3], row[4]) for row in sample], expected)
    assert len({row[3] for row in sample}) == len(sample)
    relative_ranks = [
        (eligible[row[:2]].index(row[3]) + 0.5) / row[4] for row in sample
    ]
    assert np.mean(relative_ranks) == pytest.approx(0.5, abs=1 / math.sqrt(len(sample)))
    assert_same_rows(
        sample_tickets_for_review(DeskCatalog(spark, desk).tickets.repartition(5)),
        sample,
    )


def test_approx_members_served_is_close_to_exact_counts(spark, desk):
    tickets = read_rows(desk, "support_tickets")
    members_by_day, tickets_by_day = {}, {}
    for ticket in tickets:
        members_by_day.setdefault(ticket["created_at"].date(), set()).add(
            ticket["member_id"]
        )
        tickets_by_day.setdefault(ticket["created_at"].date(), set()).add(
            ticket["ticket_id"]
        )
    rows = reach.approx_members_served(spark, desk).collect()
    assert (
        len({row.day for row in rows})
        == len(rows)
        == (max(tickets_by_day) - min(tickets_by_day)).days + 1
    )
    for day, ticket_count, *estimates in rows:
        assert ticket_count == len(tickets_by_day.get(day, ()))
        for window_days, estimate in zip((1, 7, 28), estimates):
            member_sets = [
                members_by_day.get(day - timedelta(days=lag), ())
                for lag in range(window_days)
            ]
            exact_count = len(set().union(*member_sets) - {None})
            assert abs(estimate - exact_count) <= 0.03 * exact_count


def assert_heavy_members(actual, member_ids):
    counts = Counter(member for member in member_ids if member is not None)
    total = counts.total()
    assert {m for m, n in counts.items() if n >= 0.002 * total} <= {
        row.member_id for row in actual
    }
    for member, estimate, total_rows in actual:
        assert total_rows == total
        assert abs(estimate - counts[member]) <= 0.001 * total <= counts[member]


def test_frequent_member_estimates_are_within_error_bounds(spark, desk):
    member_ids = [row["member_id"] for row in read_rows(desk, "support_tickets")]
    assert_heavy_members(
        reach.frequent_contact_members(spark, desk).collect(), member_ids
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    hot_keys_df = generate_tickets(spark, 10_000, members=15)
    tickets_df = hot_keys_df.union(
        generate_tickets(spark, 300_000, members=10**9)
    ).coalesce(2)
    member_ids = tickets_df.select("member_id").toArrow()["member_id"].to_pylist()
    assert_heavy_members(reach.find_heavy_hitters(tickets_df).collect(), member_ids)


def test_approx_percentiles_are_within_rank_error_bounds(spark, desk):
    query = f"""
        SELECT team, month, list(date_diff('second', created_at, closed_at) / 60) FROM {TICKETS_SQL}
        WHERE date_diff('second', created_at, closed_at) >= 0
        GROUP BY GROUPING SETS ((team, month), team)
    """
    minutes = {
        row[:2]: np.array(row[2]) for row in to_sorted_tuples(run_sql(query, desk))
    }
    rows = approx_resolution_percentiles(spark, desk).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in minutes.items()]
    )
    for team, month, n, *estimates in rows:
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (minutes[team, month] < estimate).sum() <= (p + 0.002) * n + 1
            assert (minutes[team, month] <= estimate).sum() >= (p - 0.002) * n - 1


def test_approx_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    num_tickets = 400_000
    duration = make_dt_interval(secs=substring("ticket_id", 2, 9).cast("int") - 1000)
    tickets_df = generate_tickets(spark, num_tickets).withColumn(
        "closed_at", col("created_at") + duration
    )
    overall_df = compute_approx_percentiles(
        tickets_df, generate_agents(spark, 0)
    ).where("month IS NULL")
    expected = [p * num_tickets / 60 for p in (0.5, 0.9, 0.99)]
    assert overall_df.first()[-3:] == pytest.approx(
        expected, abs=0.002 * num_tickets / 60
    )


def reference_raked_ratings(data_dir: str, iterations: int) -> list[tuple]:
    query = f"""
        SELECT ticket_id, team, floor(age / 10) AS band, gender, channel, avg(csat_rating) AS rating
        FROM {TICKETS_SQL} LEFT JOIN {VALID_SURVEYS_SQL} GROUP BY ALL
    """
    tickets = run_sql(query, data_dir).to_pandas()
    tickets["weight"] = np.where(tickets.rating.notna(), 1.0, np.nan)
    for margin in ["band", "gender", "channel"] * iterations:
        weights = tickets.groupby(margin, dropna=False).weight
        tickets["weight"] *= weights.transform("size") / weights.transform("sum")
    team_rows = []
    for _, group in tickets.dropna(subset="rating").groupby("team", dropna=False):
        weighted_mean = np.average(group.rating, weights=group.weight)
        team_rows.append(
            (
                group.team.iloc[0],
                len(group),
                group.rating.mean(),
                weighted_mean,
                group.weight.sum(),
            )
        )
    return team_rows


def test_weighted_csat_matches_ticket_level_raking(spark, desk):
    assert_same_rows(
        response.weighted_csat(spark, desk), reference_raked_ratings(desk, 20)
    )


def test_raking_few_cells_matches_reference_without_arrow_udfs(spark, odd_desk):
    catalog = DeskCatalog(spark, odd_desk)
    tables = catalog.tickets, catalog.agents, catalog.members, catalog.surveys
    with recorded_plans() as plans:
        raked_df = response.compute_raked_team_ratings(*tables, 2)
        assert_same_rows(raked_df, reference_raked_ratings(odd_desk, 2))
    assert plans
    assert "InArrow" not in "".join(plans)


@pytest.mark.parametrize("desk", ["small_desk", "odd_desk"], indirect=True)
def test_adjusted_csat_matches_closed_form_ridge_solution(spark, desk, as_if_large):
    query = f"FROM {TICKETS_SQL} JOIN {VALID_SURVEYS_SQL} WHERE agent_id IS NOT NULL"
    responses = run_sql(query, desk).to_pandas()
    rating = responses.csat_rating
    agents, members = (
        pd.get_dummies(responses[key]) for key in ("agent_id", "member_id")
    )
    design = np.hstack([agents, members]).astype(float)
    regularized_gram = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(regularized_gram, design.T @ (rating - rating.mean()))
    expected = [
        (agent, int(mask.sum()), rating[mask].mean(), rating.mean() + effect)
        for (agent, mask), effect in zip(agents.items(), effects)
    ]
    assert_same_rows(ratings.agent_csat_adjusted(spark, desk), expected, tolerance=2e-5)


def test_confidence_intervals_match_respondent_level_bootstrap(spark, desk):
    query = f"""
        SELECT location, list([n, total] ORDER BY member_id) FROM (
            SELECT location, member_id, count(*) AS n, sum(csat_rating)::BIGINT AS total
            FROM {TICKETS_SQL} JOIN {VALID_SURVEYS_SQL} GROUP BY ALL
        ) GROUP BY ALL
    """
    respondents = {
        location: np.array(rows)
        for location, rows in to_sorted_tuples(run_sql(query, desk))
    }
    rows = ratings.csat_bootstrap_intervals(spark, desk).collect()
    assert {row.location for row in rows} == set(respondents)
    for row in rows:
        counts, totals = respondents[row.location].T
        assert row[1:4] == (counts.sum(), len(counts), totals.sum() / counts.sum())
        assert 1 <= row.ci_low <= row.ci_high <= 5
        if row.respondents >= 100:
            indices = np.random.default_rng(0).integers(
                len(counts), size=(4000, len(counts))
            )
            means = totals[indices].sum(axis=1) / counts[indices].sum(axis=1)
            assert 0.01 < (means < row.ci_low).mean() < 0.045
            assert 0.01 < (means > row.ci_high).mean() < 0.045

    catalog = DeskCatalog(spark, desk)
    rerun_df = ratings.bootstrap_location_intervals(
        catalog.tickets.repartition(5), catalog.agents, catalog.surveys
    )
    assert_same_rows(rerun_df, rows, tolerance=0)
