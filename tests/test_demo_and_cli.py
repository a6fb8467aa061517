import pyarrow.parquet as pq
import pytest

from deskmetrics import cli
from deskmetrics.jobs import JOBS
from deskmetrics.sources import synthetic
from tests.support import assert_same_rows, parse_ts


def test_generated_agents_and_members_have_sequential_ids_and_dates(spark):
    agents = (
        synthetic.generate_agents(spark, 26)
        .select("agent_id", "name", "hire_date")
        .collect()
    )
    assert agents[24:] == [
        ("A124", "Agent_24", "2024-11-30"),
        ("A125", "Agent_25", "2019-01-01"),
    ]
    members = synthetic.generate_members(spark, 3000).toArrow().to_pandas()
    assert tuple(members.loc[299, ["member_id", "join_date"]]) == (
        "M1299",
        "2024-06-16",
    )
    assert set(members.age) == set(range(18, 71))
    assert set(members.state) == set(synthetic.STATES)


def test_generated_tickets_and_surveys_match_expected_distributions(spark):
    tickets_df = synthetic.generate_tickets(spark, 50_000)
    tickets = tickets_df.toArrow().to_pandas()
    resolution_minutes = (
        tickets.closed_at - tickets.created_at
    ).dt.total_seconds() / 60
    assert tickets.ticket_id.is_unique
    assert tickets.created_at.between(
        parse_ts("2024-01-01"), parse_ts("2024-06-29 23:59")
    ).all()
    assert set(resolution_minutes) == set(range(5, 241))
    assert resolution_minutes.mean() == pytest.approx(122.5, abs=1.5)
    assert set(tickets.agent_id) == {f"A{number}" for number in range(100, 125)}
    assert tickets.groupby(["channel", "priority"]).size().between(5250, 5850).all()

    surveys = synthetic.generate_surveys(tickets_df).toArrow().to_pandas()
    assert len(surveys.merge(tickets)) == len(surveys) == pytest.approx(40_000, abs=400)
    assert surveys.csat_rating.mean() == pytest.approx(3, abs=0.03)


def test_generated_surveys_depend_on_seed_but_not_partitioning(spark):
    tickets_df = synthetic.generate_tickets(spark)
    surveys_df = synthetic.generate_surveys(tickets_df)
    assert_same_rows(synthetic.generate_surveys(tickets_df.repartition(7)), surveys_df)
    assert (
        synthetic.generate_surveys(tickets_df, seed=1).collect() != surveys_df.collect()
    )


def test_cli_help_lists_every_job():
    help_tokens = cli.build_parser().format_help().split()
    assert all(job.__name__ in help_tokens for job in JOBS)
