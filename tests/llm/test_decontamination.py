import hashlib
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from deskmetrics.llm import decontamination
from deskmetrics.llm.positional_index import PositionalIndex
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.sources.folders import get_shared_root
from tests.llm.corpus import EDGE_CASE_TEXTS, lower, generate_text, table, write_tables
from tests.support import assert_same_rows, read_rows

ITEM_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_report(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Compute the expected contamination report with a sliding-window scan of each document."""
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            item_ids_by_ngram.setdefault(tokens[start : start + 13], set()).add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    report = []
    for doc_id, text in docs:
        tokens = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[
                        tokens[start : start + size]
                    ] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        report.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(matched_item_ids),
                digest,
                is_contaminated,
            )
        )
    return report


@pytest.mark.usefixtures("jvm_only")
def test_edge_cases_match_brute_force_report(spark, tmp_path, as_if_large):
    rng = random.Random(11)
    question = " ".join(terms(generate_text(rng, 30)))
    ngram_13, ngram_12 = (" ".join(question.split()[5 : 5 + size]) for size in (13, 12))
    items = [
        (9, question),
        (10, ngram_13),
        (10, ngram_13),
        (2, "one two"),
        (3, "Straße"),
    ]
    items += [
        (4, "again and " * 8),
        (5, None),
        (6, "?!"),
        (None, "nul"),
        (7, "never ever seen"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        question.upper().replace(" ", ",\n"),
        ngram_12,
        f"{ngram_13} {generate_text(rng, 247)}",
        f"{generate_text(rng, 248)} {ngram_13}",
        *[f"{ngram_13} {ngram_13}"] * 10,
    ]
    docs = [*enumerate(texts), (10, texts[10]), (None, ngram_13)]
    write_tables(
        tmp_path,
        documents=table(spark, docs),
        benchmark=table(spark, items, ITEM_SCHEMA),
    )

    report_df = decontamination.benchmark_contamination(spark, str(tmp_path))
    expected = brute_force_report(docs, items)
    assert [row[-1] for row in expected[10:14]] == [True, False, True, False]
    assert_same_rows(report_df.drop("n_near_items"), expected)
    assert not list(
        Path(urlparse(str(get_shared_root(spark))).path).glob("deskmetrics/postings-*")
    )


def test_sample_documents_match_brute_force_report(spark, medium_desk):
    docs, items = (
        [(row[id_column], row["text"]) for row in read_rows(medium_desk, table_name)]
        for table_name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = brute_force_report(docs, items)
    assert any(row[-1] for row in expected)
    report_df = decontamination.benchmark_contamination(spark, medium_desk)
    assert_same_rows(report_df.drop("n_near_items"), expected)


def test_persisted_index_finds_exact_and_approximate_phrase_matches(spark, tmp_path):
    texts = [
        "the red fox ran home",
        "so the red fox quickly ran home",
        "the red ran fox home",
        "the red fox ran far far away home",
        "the red ran home the red ran home",
    ]
    PositionalIndex.build(table(spark, enumerate(texts)), tmp_path / "index")
    index = PositionalIndex.open(spark, tmp_path / "index")
    phrases_df = create_literal_df(
        spark, [(7, texts[0].split())], "phrase_id int, terms array<string>"
    )
    assert index.postings.count() == sum(len(text.split()) for text in texts)
    assert_same_rows(
        index.search(phrases_df, slop=2),
        [(7, 0, 0, 5, True), (7, 1, 1, 5, False), (7, 2, 1, 5, False)],
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = table(
        spark, [(1, "a b c"), (2, "a c b"), (2, "a c b"), (3, None), (None, "A, b; c!")]
    )
    clean_df = decontamination.drop_contaminated(
        docs, table(spark, [(1, "a b c")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "term"), [(2, "extra"), (2, "extra"), (3, "extra")]
    )


def test_handles_empty_documents_or_benchmark(spark):
    measure = decontamination.measure_contamination
    assert (
        measure(table(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)).collect() == []
    )
    report_df = measure(table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA))
    assert report_df.collect() == [(1, 2, [], [], [], False)]
