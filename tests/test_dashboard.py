import csv
import re
from datetime import date
from pathlib import Path

import pytest

from deskmetrics.plans.dashboard import heatmaps, wide_table
from deskmetrics.sources.csv_extract import read_extract, write_extract
from deskmetrics.sources.folders import (
    SharedPath,
    resolve_output_folder,
    get_shared_root,
    get_warehouse_folder,
)
from deskmetrics.sources.tables import DeskCatalog
from tests.support import assert_same_rows, parse_ts, make_df, write_desk

# Synthetic dataset small enough to compute the expected results by hand.
AGENTS = [
    ("A100", "Agent_0", "East", "Texas"),
    ("A101", "Agent_1", "West", "Texas"),
    ("A102", "Agent_2", "East", "Florida"),
    ("A103", "Agent_3", "Central", "New York"),
]
MEMBERS = [
    ("M1000", 18, "Female", "CA"),
    ("M1001", 30, "Male", "NY"),
    ("M1002", 70, "Male", "CA"),
]
TICKETS = [
    (
        "T1000",
        parse_ts("2024-01-01 09:00"),
        parse_ts("2024-01-01 10:00"),
        "Phone",
        "A100",
        "M1000",
    ),
    (
        "T1001",
        parse_ts("2024-01-01 12:00"),
        parse_ts("2024-01-01 13:01"),
        "Email",
        "A100",
        "M1001",
    ),
    (
        "T1002",
        parse_ts("2024-01-07 23:30"),
        parse_ts("2024-01-08 03:30"),
        "Chat",
        "A100",
        "M1002",
    ),
    (
        "T1003",
        parse_ts("2024-01-08 00:00"),
        parse_ts("2024-01-08 00:05"),
        "Chat",
        "A101",
        "M1000",
    ),
    ("T1004", parse_ts("2024-01-08 08:00"), None, "Phone", "A102", "M1001"),
    (
        "T1005",
        parse_ts("2024-01-08 10:00"),
        parse_ts("2024-01-08 10:30"),
        "Email",
        "A999",
        "M1002",
    ),
    (
        "T1006",
        parse_ts("2024-12-30 09:00"),
        parse_ts("2024-12-30 09:20"),
        "Phone",
        "A100",
        "M9999",
    ),
]
SURVEYS = [
    ("T1000", "M1000", 5),
    ("T1001", "M1001", 2),
    ("T1003", "M1001", 1),
    ("T1005", "M1002", 4),
    ("T1006", "M9999", 4),
]


@pytest.fixture(scope="module")
def tiny_desk(tmp_path_factory):
    return write_desk(
        tmp_path_factory.mktemp("tiny_desk"),
        agents=AGENTS,
        members=MEMBERS,
        support_tickets=TICKETS,
        survey_responses=SURVEYS,
    )


def test_heatmap_by_member_state(spark, tiny_desk):
    assert_same_rows(
        heatmaps.csat_heatmap(spark, tiny_desk, region="state"),
        [("CA", 4.0, 5.0, None), ("NY", 2.0, None, None), (None, None, None, None)],
    )


def test_sla_threshold_is_configurable(spark, tiny_desk):
    catalog = DeskCatalog(spark, tiny_desk)
    wide_df = wide_table.denormalize_tickets(
        catalog.tickets,
        catalog.agents,
        catalog.members,
        catalog.surveys,
        sla_minutes=20,
    )
    assert_same_rows(
        wide_df.filter("sla_met = 1").select("ticket_id"), [("T1003",), ("T1006",)]
    )


def test_output_defaults_to_warehouse_not_scratch(spark):
    for folder in (
        wide_table.resolve_database_location(spark, None, "new"),
        resolve_output_folder(spark, None, "job"),
    ):
        assert folder.qualified().startswith(get_warehouse_folder(spark).qualified())
        assert not folder.qualified().startswith(get_shared_root(spark).qualified())


def test_export_overwrites_output_with_single_sorted_csv(spark, tiny_desk, tmp_path):
    for row_limit in (100, 3):
        wide_table.csv_sample_export(spark, tiny_desk, str(tmp_path), rows=row_limit)
    (file,) = Path(tmp_path, "wide_table_sample").glob("*.csv")
    header, *records = csv.reader(file.read_text().splitlines())
    assert tuple(header) == wide_table.WIDE_COLUMNS
    assert [record[0] for record in records] == ["T1000", "T1001", "T1002"]


def test_csv_extract_round_trips_edge_case_values(spark, tmp_path):
    # Synthetic values that exercise CSV null handling, quoting, escaping and encoding.
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "\\",
        "\\N",
        '\\"',
        "a\r\nb",
        "\r",
        "#x",
        ",",
        "😊",
        "\0",
    ]
    rows = [
        (text, parse_ts("2025-03-09 02:30:00.000001"), None, *[text] * 5)
        for text in texts
    ]
    tickets_df = make_df(spark, "support_tickets", rows)
    folder = SharedPath(spark, str(tmp_path))
    write_extract(tickets_df, folder, "extract")
    assert_same_rows(read_extract(folder, "extract", tickets_df.schema), rows)
