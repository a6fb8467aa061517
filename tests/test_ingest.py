"""Ingestion tests. All records and payloads are synthetic, and most are intentionally malformed."""

import csv
import io
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from deskmetrics.plans.quality.validation import ticket_validation
from deskmetrics.sources.schemas import SchemaMismatchError
from tests.odd_desk import generate_edge_case_tables
from tests.support import parse_ts, write_desk

NOON = parse_ts("2025-01-01 12:00")


def test_each_ticket_is_either_valid_or_quarantined(spark, odd_desk, tmp_path):
    ticket_validation(spark, odd_desk, str(tmp_path))
    valid_ids, quarantined_ids = (
        pq.read_table(tmp_path / name)["ticket_id"].to_pylist()
        for name in ("sound_tickets", "quarantined_tickets")
    )
    assert valid_ids and quarantined_ids
    assert sorted(valid_ids + quarantined_ids) == sorted(
        {row[0] for row in generate_edge_case_tables()["support_tickets"]}
    )


def test_validation_raises_on_schema_mismatch(spark, tmp_path):
    data_dir = write_desk(tmp_path / "desk")
    pq.write_table(
        pa.table({"member_id": ["M1"], "age": ["old"]}), f"{data_dir}/members.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="age should be bigint but is string.*gender.*missing"
    ):
        ticket_validation(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
