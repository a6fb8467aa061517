import random
import zlib

import numpy as np
import pytest

from deskmetrics.llm import quality_classifier
from deskmetrics.llm.quality_classifier import (
    classify_quality,
    fit_discriminant,
    quality_scores,
)
from deskmetrics.operators.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, write_tables
from tests.support import assert_same_rows, read_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % quality_classifier.NUM_FOLDS == 0


def build_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(60, 300)) for _ in range(120)]
    # Every fourth text is deliberately corrupted.
    texts[::4] = [text.upper().replace(" ", "!! ") for text in texts[::4]]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(len(texts))]
    return list(enumerate(texts + EDGE_CASE_TEXTS)), labels


def test_held_out_documents_are_classified_accurately(spark, medium_desk):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_desk, "labels")
    }
    scores = quality_scores(spark, medium_desk).collect()
    assert len(scores) == len(read_rows(medium_desk, "documents"))
    assert all(row.held_out == held_out(row.doc_id) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(40, 3)) * [1, 3, 0],
        rng.normal(size=(90, 3)) @ rng.random((3, 3)),
    ]
    rows = [
        (sample.tolist(), label) for label in (0, 1) for sample in class_samples[label]
    ]
    invalid_rows = [([9.0, 9.0, 9.0], None), ([9.0, 9.0, 9.0], 2)]
    training_df = create_literal_df(
        spark, rows + invalid_rows, "statistics array<double>, label int"
    )
    features = np.vstack(class_samples)

    class_covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled = (40 * class_covariances[0] + 90 * class_covariances[1]) / 130
    weights = []
    for samples, covariance in zip(class_samples, class_covariances):
        covariance = 0.9 * (0.8 * covariance + 0.2 * pooled) + 0.1 * np.diag(
            features.var(axis=0)
        )
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        density = np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        weights.append((len(samples) + 1) * density)

    model = fit_discriminant(training_df, pooling=0.2, shrinkage=0.1)
    assert model.probabilities(features) == pytest.approx(
        weights[1] / sum(weights), abs=1e-5
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs, labels = build_labelled_corpus()
    flipped = [(doc_id, label ^ held_out(doc_id)) for doc_id, label in labels]
    results = []
    for label_rows in (labels, flipped):
        write_tables(
            tmp_path,
            documents=table(spark, docs),
            labels=table(spark, label_rows, LABEL_SCHEMA),
        )
        results.append(quality_scores(spark, str(tmp_path)).toArrow())
    assert_same_rows(*results)


def test_edge_case_rows_are_scored_by_text_only(spark):
    docs, labels = build_labelled_corpus()
    docs += [docs[1], (None, docs[1][1]), (-1, None), (-2, "")]
    labels += [(None, 0), (-1, None), (404404, 0), labels[1]]
    scores = classify_quality(
        table(spark, docs), table(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert len(scores) == len(docs) and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert (
        scores_by_id[0]
        < 0.1
        < 0.9
        < scores_by_id[1]
        == pytest.approx(scores_by_id[None])
    )
    assert scores_by_id[-1] == pytest.approx(scores_by_id[-2])


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = table(spark, [(1, "a"), (2, None)])
    assert_same_rows(
        classify_quality(docs, table(spark, labels, LABEL_SCHEMA)),
        [(1, score), (2, score)],
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        classify_quality(
            table(spark, []), table(spark, [(1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )
