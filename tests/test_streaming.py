"""Streaming job output is independent of micro-batch boundaries, row order and restarts."""

import json
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from deskmetrics.sources.folders import SharedPath
from deskmetrics.sources.versioned import VersionedTable
from deskmetrics.streaming import live_tickets
from deskmetrics.streaming.breach_alerts import stream_sla_breach_alerts
from deskmetrics.streaming.closure_surveys import (
    ClosureMatcher,
    stream_closure_survey_match,
)
from deskmetrics.streaming.episodes import stream_member_episodes
from deskmetrics.streaming.feeds import FeedChangedError
from deskmetrics.streaming.live_tickets import (
    stream_daily_metrics,
    stream_team_sla_windows,
    stream_ticket_enrichment,
)
from deskmetrics.streaming.open_backlog import stream_open_backlog
from deskmetrics.streaming.update_intake import stream_update_intake
from tests.odd_desk import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_ts,
    count_rows_per_file,
    expected_rows,
    crash_before_commit,
    write_desk,
)

TICKETS = "support_tickets"
UPDATES = "ticket_updates"
MESSAGES = "survey_messages"


def append_file(desk: Path, table_name: str, rows) -> None:
    """Atomically add one Parquet file to a table's directory."""
    table_dir = desk / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), desk / "draft")
    (desk / "draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


@contextmanager
def failing_enrichment(ticket_id: str) -> Iterator[None]:
    """Simulate a partial write by failing only the task that writes ``ticket_id``."""
    original_enrich = live_tickets.enriched_tickets
    team_col = when(col("ticket_id") == ticket_id, raise_error("stop")).otherwise(
        col("team")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            live_tickets,
            "enriched_tickets",
            lambda *args: original_enrich(*args).withColumn("team", team_col),
        )
        yield


@pytest.mark.parametrize(
    ("job", "feeds", "last_table"),
    [
        (stream_ticket_enrichment, [TICKETS], None),
        (stream_daily_metrics, [TICKETS], "live_daily_metrics"),
        (stream_team_sla_windows, [TICKETS], "team_windows"),
        (stream_member_episodes, [TICKETS], "episodes"),
        (stream_open_backlog, [UPDATES], "open_backlog"),
        (stream_sla_breach_alerts, [UPDATES], "pending_alerts"),
        (stream_closure_survey_match, [UPDATES, MESSAGES], "unanswered_closings"),
        (stream_update_intake, [UPDATES], "hourly_intake"),
    ],
)
def test_restart_recovers_from_mid_batch_failure(
    spark, tmp_path, job, feeds, last_table
):
    data_dir = tmp_path / "desk"
    output_dir = str(tmp_path / "out")
    tables = generate_edge_case_tables(seed=2)
    for name, rows in tables.items():
        append_file(data_dir, name, rows[::2] if name in feeds else rows)
    assert_same_rows(
        job(spark, str(data_dir), output_dir), expected_rows(job, str(data_dir))
    )
    for checkpoint_dir in Path(output_dir, "checkpoints").iterdir():
        assert (
            len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 3
        ), "one file should give three batches"

    for name in feeds:
        append_file(data_dir, name, tables[name][1::2])
    if last_table:
        target_table = VersionedTable(
            SharedPath(spark, output_dir) / last_table, "unread int"
        )
        injected_failure = crash_before_commit(last_table, target_table.version + 1)
    else:
        injected_failure = failing_enrichment(
            min(set(tables[TICKETS][1::2]) - set(tables[TICKETS][::2]))[0]
        )
    with injected_failure, pytest.raises(StreamingQueryException):
        job(spark, str(data_dir), output_dir)
    assert_same_rows(
        job(spark, str(data_dir), output_dir), expected_rows(job, str(data_dir))
    )
    assert not spark.streams.active


def test_modified_source_file_is_rejected(spark, tmp_path):
    tickets = [(f"T{n}", parse_ts("2025-01-01")) for n in range(10)]
    stream_daily_metrics(
        spark, write_desk(tmp_path, support_tickets=tickets[:1]), str(tmp_path)
    )
    with pytest.raises(FeedChangedError, match="support_tickets.parquet"):
        stream_daily_metrics(
            spark, write_desk(tmp_path, support_tickets=tickets), str(tmp_path)
        )


@contextmanager
def running(spark, job, desk: Path, output: SharedPath):
    """Run ``job`` in a background thread and yield a function that polls for expected output."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, str(desk), str(output), every="200 milliseconds"
        )

        def wait_until(read_fn, expected) -> None:
            deadline = time.monotonic() + 120
            while (actual := read_fn().collect()) != expected:
                assert not future.done() and time.monotonic() < deadline, actual
                time.sleep(0.5)

        try:
            yield wait_until
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()


def test_lag_report_updates_while_stream_runs(spark, tmp_path):
    output_dir = SharedPath(spark, str(tmp_path / "out"))
    noon = parse_ts("2025-01-01 12:00")
    late_update = (1, "insert", parse_ts("2025-01-01 10:00"), noon, "T1", noon)
    append_file(tmp_path, UPDATES, [late_update])

    def read_report():
        schema = "updates bigint, redeliveries bigint, late_updates bigint, max_lag_seconds double"
        return VersionedTable(output_dir / "hourly_intake", schema).read()

    with running(spark, stream_update_intake, tmp_path, output_dir) as wait_until:
        wait_until(read_report, [(1, 0, 1, 7200.0)])
        append_file(
            tmp_path, UPDATES, [late_update, (2, "update", noon, noon, "T1", noon)]
        )
        wait_until(read_report, [(2, 1, 1, 7200.0)])


def test_unanswered_closures_update_while_stream_runs(spark, tmp_path):
    output_dir = SharedPath(spark, str(tmp_path / "out"))
    noon = parse_ts("2025-01-01 12:00")
    append_file(
        tmp_path,
        UPDATES,
        [(1, "update", noon, noon, "T1", noon, noon, None, None, "M1")],
    )
    (tmp_path / f"{MESSAGES}.parquet").mkdir()

    def read_unanswered():
        return ClosureMatcher(output_dir).unanswered.read()

    with running(
        spark, stream_closure_survey_match, tmp_path, output_dir
    ) as wait_until:
        wait_until(read_unanswered, [("T1", "M1", noon)])
        append_file(
            tmp_path,
            MESSAGES,
            [(1, noon, json.dumps({"ticket_id": "T1", "member_id": "M1"}))],
        )
        wait_until(read_unanswered, [])


def test_alert_fires_after_deadline_then_is_updated_and_retracted(spark, tmp_path):
    def process_update(update_id, ticket_id, changed_at, agent_id=None, closed_at=None):
        changed_at = parse_ts(f"2025-01-01 {changed_at}")
        created_at = parse_ts("2025-01-01 10:00")
        row = (
            update_id,
            "update",
            changed_at,
            changed_at,
            ticket_id,
            created_at,
            closed_at,
            None,
            agent_id,
        )
        append_file(tmp_path / "desk", UPDATES, [row])
        alerts_df = stream_sla_breach_alerts(
            spark, str(tmp_path / "desk"), str(tmp_path / "out")
        )
        return alerts_df.select("ticket_id", "agent_id").collect()

    assert process_update(1, "T1", "10:00", "A1") == []
    assert process_update(2, "T2", "11:01") == [("T1", "A1")]
    assert process_update(3, "T1", "10:30", "A2") == [("T1", "A2")]
    assert (
        process_update(4, "T1", "11:00", "A2", closed_at=parse_ts("2025-01-01 11:00"))
        == []
    )


def test_sparse_updates_write_only_affected_alerts(spark, tmp_path):
    created_at = parse_ts("2025-01-01 10:00")

    def make_updates(minute: int, ticket_numbers) -> list[tuple]:
        changed_at = created_at + timedelta(minutes=minute)
        return [
            (1000 * minute + n, "update", changed_at, changed_at, f"T{n}", created_at)
            for n in ticket_numbers
        ]

    def ingest_and_count_rows(rows: list[tuple]) -> int:
        append_file(tmp_path / "desk", UPDATES, rows)
        alerts_df = stream_sla_breach_alerts(
            spark, str(tmp_path / "desk"), str(tmp_path / "out")
        )
        assert alerts_df.count() == 600
        return sum(count_rows_per_file(tmp_path / "out" / "breach_alerts").values())

    ingest_and_count_rows(make_updates(0, range(600)) + make_updates(90, [0]))
    # The first correction compacts the initial alerts into the base table.
    baseline_count = ingest_and_count_rows(make_updates(10, [1]))
    assert (
        ingest_and_count_rows(make_updates(20, range(0, 600, 50)))
        == baseline_count + 12
    )


def test_late_ticket_merges_two_episodes_after_duplicate_only_batch(spark, tmp_path):
    def process_tickets(*days):
        rows = [
            {"ticket_id": day, "member_id": "M1", "created_at": parse_ts(day)}
            for day in days
        ]
        append_file(tmp_path / "desk", TICKETS, rows)
        episodes_df = stream_member_episodes(
            spark, str(tmp_path / "desk"), str(tmp_path / "out")
        )
        return [row.tickets for row in episodes_df.collect()]

    assert process_tickets("2025-01-01", "2025-01-02", "2025-01-04", "2025-01-05") == [
        2,
        2,
    ]
    assert process_tickets("2025-01-01") == [2, 2]
    assert process_tickets("2025-01-03") == [5]


def test_bounded_state_drops_no_late_rows(spark, odd_desk):
    metrics_df = stream_daily_metrics(spark, odd_desk, forget_after="1 hour")
    assert_same_rows(metrics_df, expected_rows(stream_daily_metrics, odd_desk))


def test_intake_replays_single_file_in_batches_into_daily_partitions(
    spark, odd_desk, tmp_path
):
    stream_update_intake(spark, odd_desk, str(tmp_path))
    assert (
        len(
            list((tmp_path / "checkpoints" / "late_updates" / "commits").glob("[0-9]*"))
        )
        == 3
    )
    assert any(
        (tmp_path / "checkpoints").rglob("*.changelog")
    ), "state should be in RocksDB"

    updates = set(generate_edge_case_tables()[UPDATES])
    late_rows = {row for row in updates if (row[3] - row[2]).total_seconds() > 3600}
    on_time_rows = [(*row, row[3].date()) for row in updates - late_rows]
    assert_same_rows(spark.read.parquet(str(tmp_path / "late_updates")), late_rows)
    assert_same_rows(spark.read.parquet(str(tmp_path / "timely_updates")), on_time_rows)
    assert (
        tmp_path / "timely_updates" / f"received_day={on_time_rows[0][-1]}"
    ).is_dir()
