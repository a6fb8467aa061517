from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from deskmetrics.functions import clock, measures, ratios, text
from deskmetrics.functions.office_hours import OfficeHours
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.plans.sla.targets import compute_office_hours_sla
from tests.support import assert_same_rows, parse_ts, make_df


def evaluate(spark, schema, rows, *columns):
    return [
        tuple(row)
        for row in create_literal_df(spark, rows, schema).select(*columns).collect()
    ]


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    pairs = [
        (num, denom) for num in range(-45, 46) for denom in (1, 3, 8, 40, 160, 200)
    ]
    pairs += [(2300, 160), (49_999_999, 10**10), (9 * 10**18, 10**13)]
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    actual = evaluate(
        spark, "a bigint, b bigint", pairs, ratios.rounded_ratio("a", "b")
    )
    assert actual == [(float(value),) for value in expected]


def test_ratios_are_null_for_zero_denominator_or_null_input(spark):
    columns = [
        ratios.ratio("a", "b"),
        ratios.percent("a", "b"),
        ratios.rounded_ratio("a", "b"),
    ]
    rows = [(1, 0), (None, 3), (1, None)]
    assert (
        evaluate(spark, "a bigint, b bigint", rows, *columns)
        == [(None, None, None)] * 3
    )


@pytest.mark.parametrize(
    ("created", "closed", "seconds", "met"),
    [
        ("2025-01-01 10:00:00.9", "2025-01-01 11:00:01.1", 3601, 0),
        ("2025-01-01 10:00:00.0", "2025-01-01 11:00:00.9", 3600, 1),
        ("2025-01-01 10:00:00", "2025-01-01 09:59:00", -60, 1),
        ("2025-03-09 01:30:00", "2025-03-09 03:30:00", 7200, 0),
        ("1969-12-31 23:59:58.5", "1970-01-01 00:00:00.5", 2, 1),
        ("2025-01-01 10:00:00", None, None, 0),
    ],
)
def test_resolution_time_truncates_both_timestamps_to_seconds(
    spark, created, closed, seconds, met
):
    ticket_df = make_df(
        spark,
        "support_tickets",
        [("T1", parse_ts(created), closed and parse_ts(closed))],
    )
    actual = ticket_df.select(measures.resolution_seconds(), measures.sla_met()).first()
    assert actual == (seconds, met)


def test_calendar_buckets_ignore_session_time_zone(spark):
    buckets = [
        bucket("t") for bucket in (clock.hour_of, clock.week_of, clock.iso_year_of)
    ]
    rows = [(parse_ts("2025-03-09 02:30"),), (parse_ts("2024-12-30 23:59"),)]
    assert evaluate(spark, "t timestamp_ntz", rows, *buckets) == [
        (parse_ts("2025-03-09 02:00"), date(2025, 3, 3), 2025),
        (parse_ts("2024-12-30 23:00"), date(2024, 12, 30), 2025),
    ]


def test_parse_date_returns_null_for_invalid_or_malformed_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "0000-01-01",
        "2024-02-29\n",
        "2024-02-29 10:00",
        "",
    ]
    rows = [(date_str,) for date_str in [" 2024-02-29 ", *invalid]]
    parsed = evaluate(spark, "d string", rows, text.parse_date("d"))
    assert parsed == [(date(2024, 2, 29),)] + [(None,)] * len(invalid)


def test_extract_words_tokenizes_unicode_letter_sequences(spark):
    actual = evaluate(
        spark, "c string", [("Très BIEN, 4you😊まあ",)], text.extract_words("c")
    )
    assert actual == [(["très", "bien", "you", "まあ"],)]


@pytest.mark.parametrize(
    "hours",
    [OfficeHours(), OfficeHours(time(9, 30), time(10, 15), frozenset({1, 5, 6}))],
)
def test_office_hours_sla_matches_brute_force_minute_count(spark, hours):
    minute = timedelta(minutes=1)

    def is_open(ts: datetime) -> bool:
        return (
            ts.weekday() in hours.weekdays and hours.opens <= ts.time() < hours.closes
        )

    tickets, expected = [], []
    for i in range(340):
        created_at = parse_ts("2025-03-03") + 30 * i * minute
        resolution_minutes = (i * 173) % 12_000 - 300
        elapsed = sum(
            is_open(created_at + offset * minute)
            for offset in range(resolution_minutes)
        )
        due_at, office_minutes = created_at, 0
        while office_minutes < 60:
            due_at, office_minutes = due_at + minute, office_minutes + is_open(due_at)
        tickets.append((f"T{i}", created_at, created_at + resolution_minutes * minute))
        expected.append((f"T{i}", due_at, float(elapsed), int(elapsed <= 60)))
    assert_same_rows(
        compute_office_hours_sla(make_df(spark, "support_tickets", tickets), hours),
        expected,
    )


@pytest.mark.parametrize(
    "settings", [{"closes": time(8)}, {"weekdays": frozenset({7})}]
)
def test_invalid_office_hours_raise_value_error(settings):
    with pytest.raises(ValueError):
        OfficeHours(**settings)
