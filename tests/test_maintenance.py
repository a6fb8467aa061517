import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from deskmetrics.operators.literals import create_literal_df
from deskmetrics.plans.dashboard.wide_table import wide_table_publish
from deskmetrics.plans.maintenance import dimension_refresh, incremental, upserts
from deskmetrics.sources import patched, versioned
from deskmetrics.sources.folders import SharedPath, get_shared_root
from deskmetrics.sources.patched import PatchedTable
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable
from tests.odd_desk import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    parse_ts,
    count_rows_per_file,
    expected_rows,
    make_df,
    crash_before_commit,
    write_desk,
)

SCHEMA = "key int, value string"


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that opens a table with keys 1 and 2 in one partition and 11 in another."""

    def open_table() -> VersionedTable:
        return VersionedTable(
            SharedPath(spark, str(tmp_path)), SCHEMA, floor(col("key") / 10)
        )

    open_table().overwrite(
        create_literal_df(spark, [(1, "a"), (2, "b"), (11, "c")], SCHEMA)
    )
    return open_table


def test_merge_rewrites_only_affected_partitions(spark, reopen):
    reopen().merge(create_literal_df(spark, [(2, "B"), (3, "new")], SCHEMA), ["key"])
    assert_same_rows(reopen().read(), [(1, "a"), (2, "B"), (3, "new"), (11, "c")])
    assert [Path(partition_dir).name for partition_dir in reopen().retired()] == [
        "part=0"
    ]


def test_deleting_last_row_drops_partition(spark, reopen):
    table = reopen()
    table.merge(table.read([]), ["key"], replacing=table.read([1]))
    assert reopen().partitions == {0}


def test_append_is_idempotent_per_version(spark, reopen):
    for _ in range(2):
        reopen().append(
            create_literal_df(spark, [(4, "d")], SCHEMA), version=5, source="test"
        )
    assert (reopen().read().count(), reopen().notes) == (4, {"source": "test"})


def test_partition_is_compacted_after_max_appends(spark, reopen, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_APPENDS", 2)
    for key in (3, 4):
        reopen().append(create_literal_df(spark, [(key, "x")], SCHEMA))
    assert_same_rows(reopen().read([0]).select("key"), [(1,), (2,), (3,), (4,)])
    assert len(reopen().read([0]).inputFiles()) == 1


def test_concurrent_writer_fails_on_commit_conflict(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(create_literal_df(spark, [(4, "first")], SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.append(create_literal_df(spark, [(4, "second")], SCHEMA))


def test_patches_replace_rows_by_key_and_compact_above_threshold(
    spark, tmp_path, monkeypatch
):
    def open_table() -> PatchedTable:
        return PatchedTable(SharedPath(spark, str(tmp_path)), SCHEMA, ["key"])

    def to_df(*rows):
        return create_literal_df(spark, rows, SCHEMA)

    monkeypatch.setattr(patched, "MAX_PATCH_SHARE", 100)
    open_table().overwrite(to_df((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    open_table().patch(
        to_df((1, "x"), (4, "y"), (4, "y")), deleting=to_df((1, None), (2, None))
    )
    open_table().patch(to_df((2, "back"), (1, "z")), deleting=to_df((3, None)))
    expected = [(1, "z"), (2, "back"), (4, "y"), (4, "y"), (None, "e")]
    assert_same_rows(open_table().read(), expected)
    assert open_table().entries().count() == 10

    monkeypatch.undo()
    open_table().patch(to_df((5, "new")))
    assert_same_rows(open_table().entries(), [*expected, (5, "new")])


@pytest.fixture(scope="module")
def scattered_changes(tmp_path_factory) -> str:
    """Write a 5,000-ticket dataset in which each change feed affects 20 evenly spaced IDs."""
    day, ids = parse_ts("2025-01-01"), range(5000)
    tickets = [(f"T{n}", day, None, "Chat", f"A{n}", f"M{n}") for n in ids]
    responses = (
        {"ticket_id": f"T{n}", "member_id": f"M{n}", "csat_rating": 1}
        for n in ids[3::250]
    )
    return write_desk(
        tmp_path_factory.mktemp("scattered"),
        support_tickets=tickets,
        agents=[(f"A{n}", None, "Amber") for n in ids],
        members=[(f"M{n}", 30) for n in ids],
        survey_responses=[(f"T{n}", f"M{n}", 5) for n in ids],
        ticket_updates=[
            (n, "update" if n % 500 else "delete", day, day, *tickets[n])
            for n in ids[::250]
        ],
        agent_moves=[
            (n, f"A{n}", "Birch" if n % 250 == 1 else "Amber", None, day) for n in ids
        ],
        member_updates=[
            (n, "update", day, f"M{n}", 31 if n % 250 == 2 else 30) for n in ids
        ],
        survey_messages=[
            (n, day, json.dumps(response)) for n, response in enumerate(responses)
        ],
    )


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (upserts.ticket_upsert, 20),
        (upserts.survey_upsert, 20),
        (incremental.wide_table_incremental_refresh, 20),
        (dimension_refresh.wide_table_dimension_refresh, 60),
    ],
)
def test_merge_writes_only_changed_rows_and_rerun_is_noop(
    spark, scattered_changes, tmp_path, job, changed
):
    merged_df = job(spark, scattered_changes, str(tmp_path))
    assert_same_rows(merged_df, expected_rows(job, scattered_changes))
    rows_per_file = count_rows_per_file(tmp_path)
    assert sum(rows_per_file.values()) == 5000 + changed
    job(spark, scattered_changes, str(tmp_path))
    assert count_rows_per_file(tmp_path) == rows_per_file


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert str(get_shared_root(session)) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_ticket_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_desk, tmp_path
):
    newest_first = sorted(
        generate_edge_case_tables()["ticket_updates"],
        key=lambda row: row[2],
        reverse=True,
    )
    batches = [
        make_df(spark, "ticket_updates", newest_first[start::2]) for start in range(2)
    ]
    snapshot_df = DeskCatalog(spark, odd_desk).tickets
    table = upserts.open_ticket_table(SharedPath(spark, str(tmp_path)), snapshot_df)
    for batch_df in batches * 2:
        upserts.merge_ticket_updates(table, batch_df)
    assert_same_rows(
        upserts.current_tickets(table), expected_rows(upserts.ticket_upsert, odd_desk)
    )
    assert table.version == len(batches)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upserts.ticket_upsert, "current_tickets"),
        (upserts.survey_upsert, "current_surveys"),
        (incremental.wide_table_incremental_refresh, "current_wide_table"),
        (dimension_refresh.wide_table_dimension_refresh, "refreshed_wide_table"),
    ],
)
def test_interrupted_merge_loses_no_data_and_can_be_retried(
    spark, odd_desk, tmp_path, job, table
):
    with crash_before_commit(table, version=1), pytest.raises(SimulatedCrash):
        job(spark, odd_desk, str(tmp_path))
    target_table = VersionedTable(
        SharedPath(spark, str(tmp_path / table)), "ticket_id string"
    )
    source_name = (
        "survey_responses" if job is upserts.survey_upsert else "support_tickets"
    )
    assert set(target_table.read().collect()) == {
        row[:1] for row in generate_edge_case_tables()[source_name]
    }
    for _ in range(2):
        assert_same_rows(
            job(spark, odd_desk, str(tmp_path)), expected_rows(job, odd_desk)
        )


def test_restated_daily_counts_match_full_recompute(spark, odd_desk, tmp_path):
    incremental.daily_metrics_restatement(spark, odd_desk, str(tmp_path))
    merged_rows = expected_rows(upserts.ticket_upsert, odd_desk).to_pylist()
    expected_df = incremental.daily_counts(
        make_df(spark, "support_tickets", merged_rows)
    )
    target_table = VersionedTable(
        SharedPath(spark, str(tmp_path / "daily_counts")), expected_df.schema
    )
    assert_same_rows(target_table.read(), expected_df)
