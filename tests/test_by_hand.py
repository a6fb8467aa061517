"""Tests on synthetic data small enough to compute the expected results by hand."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from deskmetrics.operators.literals import create_literal_df
from deskmetrics.plans.cases.incidents import incident_impact
from deskmetrics.plans.demand.staffing import agents_needed, staffing_plan
from deskmetrics.plans.ingest.agent_roster import agent_typed_load
from deskmetrics.plans.quality.logs import change_feed_audit, roster_drift_audit
from deskmetrics.plans.quality.timekeeping import rota_double_bookings, work_log_audit
from deskmetrics.plans.workforce.handoffs import handoff_cost, ticket_lifecycle
from deskmetrics.plans.workforce.time_use import (
    shift_utilization,
    ticket_time_breakdown,
)
from tests.support import assert_same_rows, parse_ts, read_rows, write_desk


def monday(time: str) -> datetime:
    return parse_ts(f"2025-01-06 {time}")


def update(
    update_id,
    op,
    ticket_id,
    time,
    agent=None,
    closed=None,
    opened="09:00",
    received=None,
):
    event_fields = (monday(time), monday(received or time), ticket_id, monday(opened))
    state = (
        closed and monday(closed),
        None,
        agent,
        None,
        None,
        "Closed" if closed else "Open",
    )
    return (update_id, op, *event_fields, *state)


def test_agent_load_normalizes_teams_to_most_frequent_spelling(spark, tmp_path):
    agents = [
        ("A1", "Ann", "Amber", "Pier", "2020-02-29"),
        ("A2", "Bo", "Amber ", "pier", " 2021-01-01"),
        ("A3", "Cy", "AMBER", " ", "2021-02-29"),
    ]
    assert_same_rows(
        agent_typed_load(spark, write_desk(tmp_path, agents=agents)),
        [
            ("A1", "Ann", "Amber", "Pier", date(2020, 2, 29), ""),
            ("A2", "Bo", "Amber", "Pier", date(2021, 1, 1), "team,location"),
            ("A3", "Cy", "Amber", None, None, "team,location,hire_date"),
        ],
    )


def test_change_feed_audit_flags_each_violation_type(spark, tmp_path):
    updates = [
        update(1, "insert", "T1", "09:00"),
        update(2, "update", "T1", "09:10"),
        update(3, "insert", "T1", "09:20", "A1"),
        update(4, "delete", "T1", "09:30", "A1"),
        update(5, "update", "T1", "09:40", "A1", opened="08:00"),
        update(6, "update", "T2", "09:00", received="08:59"),
        update(7, "update", "T3", "09:00", "A1"),
    ]
    data_dir = write_desk(
        tmp_path, ticket_updates=updates * 2, support_tickets=[("T3", monday("09:00"))]
    )
    assert_same_rows(
        change_feed_audit(spark, data_dir),
        [
            (2, "T1", "update", "no_change"),
            (3, "T1", "insert", "repeated_insert"),
            (5, "T1", "update", "after_delete,opening_moved"),
            (6, "T2", "update", "missing_insert,received_early"),
        ],
    )


def test_roster_drift_audit_flags_each_drift_type(spark, tmp_path):
    data_dir = write_desk(
        tmp_path,
        agents=[
            (name, None, "Amber", "Pier", "2025-01-07")
            for name in ("sound", "moved", "new")
        ],
        agent_moves=[
            (1, "sound", "Amber", "Pier", monday("10:00")),
            (2, "sound", "Birch", "Pier", monday("09:00")),
            (3, "moved", "Birch", None, monday("09:00")),
            (4, "gone", "Amber", "Pier", monday("09:00")),
        ],
        support_tickets=[("T1", monday("09:00"), None, None, "new")],
    )
    assert dict(
        roster_drift_audit(spark, data_dir).select("agent_id", "problems").collect()
    ) == {
        "moved": "team_differs,location_differs",
        "new": "not_in_log,worked_before_hire",
        "gone": "not_on_roster",
    }


def test_handoff_cost_and_ticket_lifecycle_metrics(spark, tmp_path):
    updates = [
        update(1, "insert", "quick", "09:30", "A1", closed="09:30"),
        update(2, "insert", "slow", "10:30", "A1", closed="10:30"),
        update(3, "insert", "passed", "09:00", "A1"),
        update(4, "update", "passed", "09:20", "A2", closed="09:20"),
        update(5, "update", "passed", "10:00"),
        update(6, "update", "passed", "11:00", "A1", closed="11:00"),
        update(7, "insert", "open", "09:00", "A1"),
    ]
    data_dir = write_desk(tmp_path, ticket_updates=updates * 2)
    assert_same_rows(
        handoff_cost(spark, data_dir),
        [(0, 2, 60.0, 50.0, 0.0), (2, 1, 120.0, 0.0, 100.0)],
    )
    reassigned_df = ticket_lifecycle(spark, data_dir).filter("ticket_id = 'passed'")
    assert reassigned_df.collect() == [("passed", 4, 2, 1, 80 * 60.0, 0.0)]


def test_incident_impact_counts_distinct_known_tickets(spark, tmp_path):
    tickets = [
        ("T1", monday("09:00"), monday("09:30"), None, None, "M1"),
        ("T2", monday("10:00"), monday("12:00"), None, None, "M1"),
        ("T3", monday("11:00"), None, None, None, "M2"),
        ("T4", monday("11:30"), monday("11:31"), None, None, None),
        ("T8", monday("08:00")),
    ]
    links = [("T2", "T1"), ("T3", "T2"), ("T4", "T1"), ("T9", "T8")]
    data_dir = write_desk(
        tmp_path,
        support_tickets=tickets * 2,
        ticket_links=[(*link, "duplicate", monday("12:00")) for link in links],
        survey_responses=[
            ("T1", "M1", 5),
            ("T2", "M1", 2),
            ("T2", "M1", 10),
            ("T3", "M1", 1),
        ],
    )
    assert incident_impact(spark, data_dir, min_size=4).collect() == [
        ("T1", 4, 2, monday("09:00"), monday("11:30"), 1, 50.0, 3.5)
    ]


def test_overlapping_intervals_are_not_double_counted_in_tickets_or_shifts(
    spark, tmp_path
):
    shift_start = parse_ts("2025-01-05 23:00")
    work_log = [
        (1, "T1", "A1", monday("00:10"), monday("00:40")),
        (2, "T1", "A2", monday("00:30"), monday("00:50")),
        (3, "T1", "A1", monday("01:50"), monday("02:30")),
        (4, "T1", "A1", monday("01:00"), None),
    ]
    data_dir = write_desk(
        tmp_path,
        support_tickets=[("T1", monday("00:00"), monday("02:00"))] * 2,
        ticket_work_log=work_log * 2,
        agent_shifts=[
            (n, "A1", "Chat", shift_start, monday(end))
            for n, end in enumerate(["01:00", "02:00"])
        ],
    )
    assert ticket_time_breakdown(spark, data_dir).collect() == [
        ("T1", 3, 2, 600, 3000, 3600, "idle")
    ]
    assert_same_rows(
        shift_utilization(spark, data_dir),
        [
            ("A1", date(2024, 12, 30), 3600, 0, 0, 0.0),
            ("A1", date(2025, 1, 6), 7200, 2400, 1800, 100 / 3),
            ("A2", date(2025, 1, 6), 0, 0, 1200, None),
        ],
    )


def test_double_bookings_require_overlapping_shifts_for_same_agent(spark, tmp_path):
    hours = [
        ("A1", "08", "12"),
        ("A1", "10", "14"),
        ("A1", "14", "18"),
        ("A2", "08", "12"),
    ]
    hours += [(None, "08", "12")] * 2
    shifts = [
        (n, agent, "Chat", monday(a), monday(b))
        for n, (agent, a, b) in enumerate(hours)
    ]
    actual_df = rota_double_bookings(spark, write_desk(tmp_path, agent_shifts=shifts))
    assert actual_df.collect() == [("A1", monday("10"), monday("12"), 2)]


def test_work_log_audit_flags_each_violation_type(spark, tmp_path):
    work_log = [
        (1, "T1", "A1", monday("09"), monday("17")),
        (2, "T1", "A1", monday("08"), monday("17")),
        (3, "T1", "A404", monday("11"), monday("11")),
        (4, None, "A1", monday("09"), None),
    ]
    data_dir = write_desk(
        tmp_path,
        agents=[("A1",)],
        support_tickets=[("T1", monday("09"), monday("10"))],
        ticket_work_log=work_log * 2,
    )
    assert sorted(
        work_log_audit(spark, data_dir).select("work_id", "problems").collect()
    ) == [
        (2, "left_running,before_opening"),
        (3, "unknown_agent,no_length,after_closing"),
        (4, "unknown_ticket,never_stopped"),
    ]


def erlang_agents(tickets_per_hour: float, handle_minutes: float) -> int:
    load = tickets_per_hour * handle_minutes / 60
    agents = 0
    blocking_prob = 1.0
    while load > 0:
        agents += 1
        blocking_prob = load * blocking_prob / (agents + load * blocking_prob)
        if agents > load:
            wait_prob = blocking_prob / (1 - load / agents * (1 - blocking_prob))
            if (
                wait_prob
                * math.exp(
                    (load - agents) * max(0, 60 - handle_minutes) / handle_minutes
                )
                <= 0.2
            ):
                break
    return agents


def test_agents_needed_matches_erlang_c_from_zero_to_high_load(spark):
    cases = [
        (t, m)
        for t in (0.0, 0.01, 1.0, 6.0, 75.5, 4e3, 3e5)
        for m in (0.0, 10.0, 55.0, 90.0)
    ]
    cases_df = create_literal_df(spark, cases, "tickets double, minutes double")
    actual_df = cases_df.select("*", agents_needed(col("tickets"), col("minutes")))
    assert_same_rows(actual_df, [(*case, erlang_agents(*case)) for case in cases])
    assert erlang_agents(1, 60) == 3


@pytest.mark.parametrize("desk", ["small_desk", "odd_desk"])
def test_staffing_plan_matches_reference_calculation(spark, request, desk):
    desk = request.getfixturevalue(desk)

    def get_channel_group(row: dict) -> str:
        return (
            row["channel"] if row["channel"] in ("Phone", "Email", "Chat") else "Other"
        )

    tickets = {
        row["ticket_id"]: (get_channel_group(row), row["created_at"])
        for row in read_rows(desk, "support_tickets")
    }
    daily_counts = Counter((channel, ts.date()) for channel, ts in tickets.values())
    hourly_counts = Counter(
        (channel, ts.isoweekday(), ts.hour) for channel, ts in tickets.values()
    )
    minutes = defaultdict(Counter)
    for row in {
        row["work_id"]: row for row in read_rows(desk, "ticket_work_log")
    }.values():
        duration = (
            (row["ended_at"] or row["started_at"]) - row["started_at"]
        ).total_seconds() / 60
        if duration > 0 and row["ticket_id"] in tickets:
            minutes[tickets[row["ticket_id"]][0]][row["ticket_id"]] += duration
    last_day = max(day for _, day in daily_counts)
    shifts = read_rows(desk, "agent_shifts")

    plan = staffing_plan(spark, desk).collect()
    assert len({row[:3] for row in plan}) == len(plan) == 672
    for (
        channel,
        weekday,
        hour,
        share,
        handle_time,
        forecast,
        required,
        scheduled,
    ) in plan:
        day = last_day + timedelta((weekday - last_day.isoweekday() - 1) % 7 + 1)
        start = datetime(day.year, day.month, day.day, hour)
        weekday_total = sum(hourly_counts[channel, weekday, h] for h in range(24))
        baseline = statistics.median(
            daily_counts[channel, day - timedelta(weeks=n)] for n in range(1, 9)
        )
        on_duty = [
            s for s in shifts if s["ends_at"] and s["starts_at"] <= start < s["ends_at"]
        ]
        assert share == pytest.approx(
            hourly_counts[channel, weekday, hour] / (weekday_total or 1)
        )
        assert handle_time == pytest.approx(
            minutes[channel].total() / (len(minutes[channel]) or 1)
        )
        assert (
            0
            <= forecast
            == pytest.approx(share * baseline, abs=share * (0.4 * baseline + 5))
        )
        assert required == erlang_agents(forecast, handle_time)
        assert scheduled == len(
            {s["agent_id"] for s in on_duty if get_channel_group(s) == channel} - {None}
        )
