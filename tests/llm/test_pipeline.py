import random

from pyspark.sql.functions import length

import corpus_pipeline
from deskmetrics.sources.sinks import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    split_words,
    write_tables,
)

SCHEMA = "doc_id bigint, text string, source string"
FOOTER = "Subscribe to our made-up newsletter"


def write_corpus(spark, folder, rows, labels=(), items=()) -> str:
    return write_tables(
        folder,
        documents=table(spark, rows, SCHEMA).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        labels=table(spark, labels, "doc_id bigint, quality int, toxic int"),
        benchmark=table(spark, items, "item_id bigint, text string"),
    )


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    rng = random.Random(16)
    clean_docs = {doc_id: generate_text(rng, 150) for doc_id in [*range(200), None]}
    question = generate_text(rng, 30)
    # These texts are deliberately corrupted so that they fail the quality rules.
    low_quality_texts = [
        generate_text(rng, 150).replace(" ", " | ") for _ in range(20)
    ] + EDGE_CASE_TEXTS
    injected_docs = {
        **{300 + n: text for n, text in enumerate(low_quality_texts)},
        **{400 + n: f"{generate_text(rng, 150)}\n{FOOTER}" for n in range(3)},
        500: clean_docs[0],
        501: clean_docs[1].replace("\n", "  "),
        600: f"{generate_text(rng, 100)}{question}",
    }
    rows = [
        (doc_id, text, rng.choice(["a", "b", None]))
        for doc_id, text in (clean_docs | injected_docs).items()
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(80)]
    data_dir = write_corpus(spark, tmp_path, [*rows, rows[5]], labels, [(1, question)])

    docs = raw_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
        assert {(row.n_lines, row["a.b"], row.row) for row in rows_by_stage[name]} == {
            ("extra",) * 3
        }

    ids_by_stage = {
        name: {row.doc_id for row in stage_rows}
        for name, stage_rows in rows_by_stage.items()
    }
    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["line_dedup"]
        == {*clean_docs, 400, 401, 402, 500, 501, 600}
    )
    assert [
        row.doc_id for row in rows_by_stage["line_dedup"] if FOOTER in row.text
    ] == [402]
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["line_dedup"])
    assert ids_by_stage["near_dedup"] == ids_by_stage["line_dedup"] - {500, 501}
    assert len(rows_by_stage["near_dedup"]) == len(ids_by_stage["near_dedup"])
    assert ids_by_stage["decontamination"] == ids_by_stage["near_dedup"] - {600}

    budget = sum(len(split_words(row.text)) for row in rows_by_stage["decontamination"])
    assert ids_by_stage["source_mixing"] < ids_by_stage["decontamination"]
    for weight, source in enumerate(["a", "b", None], 1):
        sampled_words = sum(
            len(split_words(row.text))
            for row in rows_by_stage["source_mixing"]
            if row.source == source
        )
        assert abs(sampled_words - budget * weight / 6) < 160


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert mixed_df.collect() == [] and "mix_offset" in mixed_df.columns
