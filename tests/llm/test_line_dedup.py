import random

import pytest

from deskmetrics.llm.line_dedup import deduplicate_lines, shared_line_removal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_reference_sql,
    table,
    write_tables,
)
from tests.support import assert_same_rows

FOOTER = "All rights reserved."


def test_keeps_shared_lines_only_in_last_document(spark):
    short_line = FOOTER[:19]
    rare_line = "A line that only two documents hold"
    cases = [
        (
            1,
            f"first\n\t{FOOTER.upper()} \r\n{short_line}\n",
            f"first\n{short_line}\n",
            4,
            1,
        ),
        (2, f"{FOOTER}\n{FOOTER}", "", 2, 2),
        (
            3,
            f"{rare_line}\n{rare_line}\n{short_line}",
            f"{rare_line}\n{rare_line}\n{short_line}",
            3,
            0,
        ),
        (4, f"{rare_line}\n{FOOTER}", rare_line, 2, 1),
        (4, f"{rare_line}\n{FOOTER}", rare_line, 2, 1),
        (4, "another\ntext", "another\ntext", 2, 0),
        (
            5,
            f"{FOOTER}\n{short_line}\n{FOOTER}",
            f"{FOOTER}\n{short_line}\n{FOOTER}",
            3,
            0,
        ),
        (6, None, None, 1, 0),
        (7, "", "", 1, 0),
        (None, f"{FOOTER}\n{rare_line}", rare_line, 2, 1),
    ]
    docs = table(spark, [case[:2] for case in cases])
    deduped_df = deduplicate_lines(docs)
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped", "position"),
        [(case[0], *case[2:], "extra") for case in cases],
    )


@pytest.mark.usefixtures("jvm_only")
def test_skewed_lines_and_edge_cases_match_reference_sql(spark, tmp_path, as_if_large):
    rng = random.Random(12)
    boilerplate_lines = [FOOTER] * 5 + ["É" * 20, "é" * 20, "😊" * 19, f" {FOOTER}", ""]
    texts = [
        "\n".join([*rng.choices(boilerplate_lines, k=3), generate_text(rng, 20)])
        for _ in range(300)
    ]
    docs = table(
        spark, enumerate([f"x\n{FOOTER}\n" * 30_000, *EDGE_CASE_TEXTS * 3, *texts])
    )
    data_dir = write_tables(tmp_path, documents=docs.select("doc_id", "text"))
    assert_same_rows(
        shared_line_removal(spark, data_dir),
        run_reference_sql(shared_line_removal, data_dir),
    )


def test_sample_documents_match_reference_sql(spark, medium_desk):
    expected = run_reference_sql(shared_line_removal, medium_desk)
    assert_same_rows(shared_line_removal(spark, medium_desk), expected)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []
