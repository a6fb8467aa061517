"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over 12 transformed text features. Its covariance is shrunk towards the
pooled covariance and then towards the overall variances (Friedman, 1989), which keeps it invertible
when a feature is constant within the class. Spark aggregates the moments of all labelled rows, so
only a fixed number of sums is collected to the driver.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    col,
    crc32,
    flatten,
    get,
    length,
    lit,
    log1p,
    pandas_udf,
    posexplode,
    regexp_count,
    size,
    sqrt,
    transform,
)

from deskmetrics.llm.tables import read_table
from deskmetrics.llm.text import (
    let,
    split_lines,
    null_to_empty,
    count_duplicate_lines,
    tokenize,
)
from deskmetrics.sources.sinks import materialize

NUM_FOLDS = 5
ACCEPT_THRESHOLD = 0.3

# Character classes counted per word: uppercase, digits, basic punctuation, emphasis, other symbols.
_CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"[0-9]",
    r"[.,;:]",
    r"[!?]",
    r"[^a-z\s\p{L}0-9.,;:!?]",
)
# Added to the denominator of each rate, so that one unusual word doesn't dominate a short text.
_SMOOTHING_WORDS = 5


def document_statistics(text: Column | str) -> Column:
    """Return a text's feature array, with log-transformed sizes and square-root-transformed rates."""
    text = null_to_empty(text)

    def extract_features(words: Column) -> Column:
        word_count = size(words)
        feature_counts = [
            *(regexp_count(text, lit(pattern)) for pattern in _CHARACTER_CLASSES),
            size(F.filter(words, lambda word: length(word) <= 3)),
            size(F.filter(words, lambda word, i: word == get(words, i + 1))),
            word_count - size(array_distinct(words)),
            count_duplicate_lines(text),
        ]
        return array(
            log1p(word_count),
            log1p(length(text) / (word_count + 1)),
            log1p(word_count / size(split_lines(text))),
            *(
                sqrt(count / (word_count + _SMOOTHING_WORDS))
                for count in feature_counts
            ),
        )

    return let(tokenize(text), extract_features)


class Gaussian:
    """A multivariate normal density. The Cholesky factor is computed once and reused for scoring."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        cholesky = np.linalg.cholesky(covariance)
        self.mean = mean
        self.inverse_cholesky = np.linalg.inv(cholesky)
        self.log_scale = np.log(np.diag(cholesky)).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-density, up to a constant that depends only on the dimension."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_cholesky.T).sum(
            axis=1
        )
        return -mahalanobis / 2 - self.log_scale


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: the prior log-odds of label 1, and the class densities if both labels occur."""

    prior_log_odds: float
    densities: tuple[Gaussian, Gaussian] | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.densities:
            negative, positive = self.densities
            log_odds += positive.log_density(features) - negative.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column) -> Column:
        """Apply :meth:`probabilities` to a column produced by :func:`document_statistics`."""

        @pandas_udf("double")
        def probability(batch: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(np.stack(batch.to_numpy())))

        return probability(features)


def fit_discriminant(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> Discriminant:
    """Fit the model on rows with a ``statistics`` array and a ``label`` of 0 or 1, ignoring others.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is
    the weight of the overall variances. If either label is missing, the model predicts the smoothed
    prior for every text.
    """
    examples = examples.where(col("label").isin(0, 1))
    # Prepend a 1 so that the pairwise products also yield the row count and the first-order sums.
    products = let(
        array_prepend("statistics", 1.0),
        lambda x: flatten(
            transform(
                x, lambda a, i: transform(F.slice(x, i + 1, size(x)), lambda b: a * b)
            )
        ),
    )
    sums = (
        examples.select(
            "label", size("statistics").alias("width"), posexplode(products)
        )
        .groupBy("label", "width", "pos")
        .agg(F.sum("col"))
        .collect()
    )
    dim = sums[0].width + 1 if sums else 1
    triu_indices = list(combinations_with_replacement(range(dim), 2))
    moments = np.zeros((2, dim, dim))
    for label, _, position, total in sums:
        row, column = triu_indices[position]
        moments[int(label), row, column] = moments[int(label), column, row] = total

    class_counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        return Discriminant(prior_log_odds, None)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-6)
    negative, positive = (
        Gaussian(
            mean,
            (1 - shrinkage) * ((1 - pooling) * class_cov + pooling * pooled_cov)
            + shrinkage * variances,
        )
        for mean, class_cov in zip(means, covariances)
    )
    return Discriminant(prior_log_odds, (negative, positive))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and return each row's ``doc_id`` and ``score``.

    The score is the probability of quality 1 and depends only on the full ``text``, so identical
    texts get the same score. Null text is scored as an empty string. Duplicate document rows are
    retained in both training and scoring. Null and unmatched labels are ignored; with no labels,
    every score is 0.5. Other columns are ignored, and empty input produces an empty result.
    """
    features = materialize(
        docs.select("doc_id", document_statistics("text").alias("statistics"))
    )
    training_labels = labels.select("doc_id", col("quality").alias("label")).distinct()
    model = fit_discriminant(features.join(training_labels, "doc_id"))
    return features.select("doc_id", model.score(col("statistics")).alias("score"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of ids whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return classify_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= ACCEPT_THRESHOLD).cast("int").alias("predicted"),
    )
