import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskmetrics.llm import quality_rules
from deskmetrics.llm.quality_rules import (
    drop_low_quality,
    evaluate_document_quality,
    quality_verdicts,
)
from deskmetrics.operators.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, split_words
from tests.support import assert_same_rows, read_rows


def expected_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def generate_numbered_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


def test_base_rules_on_edge_cases_and_threshold_boundaries(spark):
    half_repeated = f"{generate_numbered_words(15)} {generate_numbered_words(30, 'v')} {generate_numbered_words(15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_numbered_words(49),
        generate_numbered_words(50),
        half_repeated,
        half_repeated.replace(" v0", ""),
        "a a a a",
    ]
    texts += ["<a|b> #1\n \n \n<a|b> #1\n<a|b> #1\r\n"]
    rows = [*enumerate(texts), (None, half_repeated), (0, texts[0])]
    verdicts = evaluate_document_quality(table(spark, rows), table(spark, []))
    expected = [(doc_id, *expected_quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(verdicts, [(*row, not row[-1], 0.0) for row in expected])


def test_score_matches_mean_multinomial_log_ratio(spark):
    rng = random.Random(9)
    texts = [generate_text(rng, 80) for _ in range(20)]
    ngrams = [
        [*((w, None) for w in split_words(t)), *zip(split_words(t), split_words(t)[1:])]
        for t in texts
    ]
    distinct_ngrams = create_literal_df(
        spark,
        list({g for doc_ngrams in ngrams for g in doc_ngrams}),
        "a string, b string",
    )
    hashed = distinct_ngrams.select("a", "b", F.hash("a", "b")).collect()
    bucket_by_ngram = {
        (a, b): hash_value % quality_rules.NUM_BUCKETS for a, b, hash_value in hashed
    }
    trusted_counts, raw_counts = (
        Counter(bucket_by_ngram[g] for doc_ngrams in subset for g in doc_ngrams)
        for subset in (ngrams[:8], ngrams)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        b: math.log((trusted_counts[b] + 5) / (raw_counts[b] * scale + 5))
        for b in raw_counts
    }

    docs = table(spark, enumerate(texts))
    scores = dict(
        evaluate_document_quality(docs, docs.filter("doc_id < 8"))
        .select("doc_id", "log_ratio")
        .collect()
    )
    expected = {
        n: np.mean([log_ratios[bucket_by_ngram[g]] for g in doc_ngrams])
        for n, doc_ngrams in enumerate(ngrams)
    }
    assert scores == pytest.approx(expected, abs=1e-4)


@pytest.mark.usefixtures("jvm_only")
def test_unlabelled_documents_are_dropped_only_when_corrupted(spark):
    rng = random.Random(10)
    texts = [generate_text(rng, 200) for _ in range(300)]
    # The last 30 texts are deliberately corrupted.
    texts[270:] = [text.replace(" ", "$$$ ") for text in texts[270:]]
    docs = table(spark, [*enumerate(texts), (200, texts[200]), (300, None)])
    label_rows = [(n, 1, None) for n in range(100)]
    label_rows += [(270, 0, 0), (271, 1, 1), (272, None, 0), (None, 1, 0)]
    labels = table(spark, label_rows * 2, "doc_id int, quality int, toxic int")
    trusted_docs = quality_rules.select_trusted_documents(docs, labels)
    filtered_docs = drop_low_quality(docs, trusted_docs)
    assert trusted_docs.count() == 100
    assert filtered_docs.columns == docs.columns
    assert_same_rows(
        filtered_docs.select("doc_id", "kept"),
        [(n, "extra") for n in [*range(270), 200]],
    )


@pytest.mark.parametrize("changed_words", [0, 2])
def test_heavy_duplication_does_not_affect_verdicts(spark, changed_words):
    rng = random.Random(12)
    texts = [generate_text(rng, 200) for _ in range(300)]
    # The last 30 texts are deliberately corrupted.
    texts[270:] = [text.replace(" ", "$$$ ") for text in texts[270:]]
    for _ in range(300):
        duplicate_words = split_words(texts[200])
        for position in rng.sample(range(200), changed_words):
            duplicate_words[position] = generate_text(rng, 1)
        texts.append(" ".join(duplicate_words))
    docs = table(spark, enumerate(texts))
    rejected = evaluate_document_quality(docs, docs.filter("doc_id < 100")).filter(
        "NOT kept"
    )
    assert_same_rows(rejected.select("doc_id"), [(n,) for n in range(270, 300)])


def test_many_borderline_near_duplicates_of_multiple_texts_do_not_affect_verdicts(
    spark, tmp_path
):
    def build_shingles(words: list[str]) -> set[tuple]:
        return set(zip(*(words[n:] for n in range(5))))

    rng = random.Random(13)
    texts = [generate_text(rng, 200) for _ in range(300)]
    # Synthetic test data: corrupt the last 30 texts and strip most or all periods from two others.
    texts[270:] = [text.replace(" ", "$$$ ") for text in texts[270:]]
    texts[201] = texts[201].replace(".", "", texts[201].count(".") - 2)
    texts[202] = texts[202].replace(".", "")
    for original_words in [split_words(text) for text in texts[200:203]] * 2000:
        duplicate_words = list(original_words)
        for position in rng.sample(range(200), 4):
            duplicate_words[position] = generate_text(rng, 1).strip(" .\n")
        original_shingles = build_shingles(original_words)
        duplicate_shingles = build_shingles(duplicate_words)
        assert (
            len(original_shingles & duplicate_shingles)
            / len(original_shingles | duplicate_shingles)
            > 0.8
        )
        texts.append(" ".join(duplicate_words))
    arrow_table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(arrow_table, tmp_path / "documents.parquet")
    docs = spark.read.parquet(str(tmp_path)).repartition(8)
    rejected = evaluate_document_quality(docs, docs.filter("doc_id < 100")).filter(
        "NOT kept"
    )
    assert_same_rows(rejected.select("doc_id"), [(n,) for n in range(270, 300)])


def test_sample_document_counts_match_reference_and_verdicts_match_labels(
    spark, medium_desk
):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, medium_desk).collect()
    }
    for doc in read_rows(medium_desk, "documents"):
        assert verdicts[doc["doc_id"]][1:7] == expected_quality_counts(doc["text"])
    labels = read_rows(medium_desk, "labels")
    for quality in (0, 1):
        class_verdicts = [
            verdicts[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row.kept == quality for row in class_verdicts if not row.base_failed]
            )
            > 0.95
        )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        evaluate_document_quality(
            table(spark, []), table(spark, [(1, "trusted")])
        ).collect()
        == []
    )
