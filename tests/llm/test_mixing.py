import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, lit

from deskmetrics.llm import mixing
from deskmetrics.llm.prefix_sums import with_prefix_sums
from deskmetrics.operators.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, table, split_words
from tests.support import assert_same_rows, large_table_plans

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"": 1, "Z": 2, "big": 3, "blank": 1, "tiny": 2, "é": 3, None: 1}


def build_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["big"] * 5 + ["", "Z", "é", None]
    rows = [("w " * rng.randint(1, 40), rng.choice(sources)) for _ in range(600)]
    rows += [(text, "big") for text in EDGE_CASE_TEXTS[:-1]] + [
        (None, "blank"),
        ("a b c", "tiny"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def redistribute_budget(source_sizes: Counter, budget: int) -> dict:
    targets, uncapped_sources = {}, set(source_sizes)
    while True:
        budget_per_weight = Fraction(
            budget - sum(targets.values()), sum(WEIGHTS[s] for s in uncapped_sources)
        )
        sources_over_cap = {
            s
            for s in uncapped_sources
            if budget_per_weight * WEIGHTS[s] > 3 * source_sizes[s]
        }
        if not sources_over_cap:
            return targets | {
                s: budget_per_weight * WEIGHTS[s] for s in uncapped_sources
            }
        targets |= {s: 3 * source_sizes[s] for s in sources_over_cap}
        uncapped_sources -= sources_over_cap


@pytest.fixture(scope="module")
def mix(spark):
    docs = table(spark, build_corpus(), SCHEMA)
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))


def test_sampled_word_counts_approximate_capped_targets(mix):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in build_corpus():
        source_sizes[source] += len(split_words(text))
    targets = redistribute_budget(source_sizes, source_sizes.total())
    report = sorted(mixing.count_sampled_words(mix).collect())
    assert [row.size for row in report] == [
        len(split_words(text)) for _, text, _ in build_corpus()
    ]
    for row in report:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets[row.source])
        )
        assert row.taken in [epochs * row.size for epochs in range(4)]
        sampled_words[row.source] += row.taken
    assert sampled_words["tiny"] == targets["tiny"] == 9
    assert all(
        abs(sampled_words[source] - targets[source]) <= 40 for source in source_sizes
    )
    assert source_sizes.total() - 40 < sampled_words.total() <= source_sizes.total()


def test_long_document_at_cutoff_does_not_underfill_target(spark):
    sizes_by_source = {"long": [5] * 400 + [700] * 10, "short": [5] * 600}
    rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    docs = table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, [1]), budget=8000
    )
    sampled_words = dict(mix_plan.schedule.groupBy("source").sum("size").collect())
    assert sampled_words == {"long": 4000, "short": 4000}


def test_sample_sources_are_within_tolerance_of_targets(spark, medium_desk):
    totals_df = (
        mixing.source_mix(spark, medium_desk).groupBy("source", "target").sum("taken")
    )
    assert (
        max(
            abs(sampled_words / target - 1)
            for _, target, sampled_words in totals_df.collect()
        )
        < 0.05
    )


def test_schedule_is_contiguous_and_ordered_by_virtual_finish_time(mix):
    targets = {row.source: row.target for row in mix.documents.collect()}
    schedule = mix.schedule.orderBy("mix_offset").collect()
    scheduled_words, finish_times = Counter(), []
    for entry in schedule:
        assert entry.mix_offset == scheduled_words.total()
        scheduled_words[entry.source] += entry.size
        finish_times.append(scheduled_words[entry.source] / targets[entry.source])
    assert finish_times == sorted(finish_times)
    doc_ids = [entry.doc_id for entry in schedule if entry.source == "big"]
    assert doc_ids != sorted(doc_ids)


@pytest.mark.usefixtures("jvm_only")
def test_mix_is_independent_of_partitioning(spark, mix):
    with large_table_plans(spark):
        docs = table(spark, build_corpus()[::-1], SCHEMA).repartition(5)
        repartitioned_mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
        assert_same_rows(repartitioned_mix.schedule, mix.schedule)


def test_prefix_sums_accumulate_across_range_partitions(spark, as_if_large):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals_df = with_prefix_sums(
            spark.range(1000), [desc("id")], above="id", rank=lit(1)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(totals_df.inputFiles()) == 8
    assert_same_rows(
        totals_df, [(n, sum(range(n + 1, 1000)), 999 - n) for n in range(1000)]
    )


def test_handles_duplicate_rows_null_ids_and_oversized_budget(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, long_text, "s"),
        (2, "", "s"),
        (3, "c", "unweighted"),
    ]
    docs = table(spark, rows, SCHEMA)
    weights_df = create_literal_df(
        spark, [("s", 1), ("absent", 5)], "source string, weight int"
    )
    mixed_df = mixing.apply_mix(
        docs, mixing.plan_mix(docs, weights_df, 10**9, max_epochs=2)
    )
    assert mixed_df.columns == [*docs.columns, "mix_offset"]
    mixed_rows = mixed_df.collect()
    assert Counter((row.doc_id, row.epoch) for row in mixed_rows) == {
        (1, 0): 2,
        (1, 1): 2,
        (None, 0): 1,
        (None, 1): 1,
    }
    assert [row.mix_offset for row in mixed_rows] == sorted(
        row.mix_offset for row in mixed_rows
    )
    assert {row["size"] for row in mixed_rows} == {"extra"}


def test_empty_input_returns_empty_mix(spark):
    docs = table(spark, [], SCHEMA)
    assert (
        mixing.count_sampled_words(
            mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
        ).count()
        == 0
    )
