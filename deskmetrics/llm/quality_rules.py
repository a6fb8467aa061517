"""Quality rules: two base rules, then a likelihood ratio against trusted text.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
estimated from trusted documents and one from the whole raw corpus (Xie et al., 2023). A document's
score is the mean log-ratio of the two over its n-grams, and it is kept if it meets a fixed threshold.

Duplicate detection shuffles a few dozen hashes per document, and counting shuffles at most one row
per bucket and task. Scoring needs no shuffle: the model is a fixed-size array in a column expression.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from deskmetrics.llm.bloom import possible_hits
from deskmetrics.llm.copy_weights import FULL_WEIGHT, downweight_duplicates
from deskmetrics.llm.tables import read_table, exclude_doc_ids
from deskmetrics.llm.text import let, null_to_empty, count_duplicate_lines, tokenize
from deskmetrics.sources.sinks import materialize

NUM_BUCKETS = 2**16
PSEUDO_COUNT = 5.0
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Most of a raw corpus is acceptable, so acceptable text scores near 0. The default rejects text
    whose n-grams are on average 11% less likely in trusted text than in the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.12


def ngram_buckets(words: Column, num_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram. Hashing is case-sensitive."""
    unigrams = transform(words, lambda word: pmod(F.hash(word), lit(num_buckets)))
    bigrams = transform(
        F.slice(words, 2, size(words)),
        lambda word, prev_pos: pmod(
            F.hash(get(words, prev_pos), word), lit(num_buckets)
        ),
    )
    return concat(unigrams, bigrams)


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    pseudo_count: float = PSEUDO_COUNT,
) -> list[float]:
    """Return the log-ratio of each bucket's probability in ``trusted`` to its probability in ``raw``.

    Every text in both tables is counted with its weight from :func:`downweight_duplicates`, so a
    text is not penalised just for being duplicated. The raw counts are scaled to the trusted total
    before the pseudo-count is added, so both are smoothed equally and a bucket with little
    evidence stays near 0. If either table has no words, all log-ratios are 0.
    """
    trusted_counts = _bucket_counts(trusted, num_buckets)
    raw_counts = _bucket_counts(raw, num_buckets)
    if not any(raw_counts):
        return [0.0] * num_buckets
    scale = sum(trusted_counts) / sum(raw_counts)
    return [
        math.log((trusted_count + pseudo_count) / (scale * raw_count + pseudo_count))
        for trusted_count, raw_count in zip(trusted_counts, raw_counts)
    ]


def _bucket_counts(docs: DataFrame, num_buckets: int) -> list[float]:
    ngrams = let(tokenize("text"), lambda words: ngram_buckets(words, num_buckets))
    # Lambdas exclude an operator from whole-stage codegen. Build the arrays first, behind a
    # generator that the optimizer leaves in place, so that the per-n-gram operator has no lambdas.
    weights = dict(
        downweight_duplicates(docs)
        .select("weight", explode(array(ngrams)).alias("ngrams"))
        .select("weight", explode("ngrams").alias("bucket"))
        .groupBy("bucket")
        .sum("weight")
        .collect()
    )
    return [weights.get(bucket, 0) / FULL_WEIGHT for bucket in range(num_buckets)]


def count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Longs sort much faster than strings, so each trigram is first packed into a long, with its hash
    in the high bits and its position in the low bits. Only the few trigrams with duplicate hashes
    are compared as strings.
    """

    def ngram_at(pos: Column) -> list[Column]:
        return [get(words, pos + i) for i in range(_REPEAT_NGRAM_SIZE)]

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(concat_ws(" ", *ngram_at(pos)).alias("window"), pos.alias("at"))

    packed = transform(
        F.slice(words, _REPEAT_NGRAM_SIZE, size(words)),
        lambda _, pos: shiftleft(F.hash(*ngram_at(pos)).cast("bigint"), 32) + pos,
    )
    candidates = _values_with_duplicate_keys(packed, lambda x: shiftright(x, 32))
    duplicates = _values_with_duplicate_keys(
        transform(candidates, unpack_ngram), lambda x: x["window"]
    )
    positions = transform(
        duplicates["at"], lambda pos: sequence(pos, pos + _REPEAT_NGRAM_SIZE - 1)
    )
    return size(array_distinct(flatten(positions)))


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the ``values`` with a duplicate ``key``. Sorting them must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(get(sorted_values, i + 1)))
            | (key(x) == key(get(sorted_values, i - 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def evaluate_text_quality(
    text: Column | str,
    log_ratios: list[float],
    thresholds: QualityThresholds = QualityThresholds(),
) -> Column:
    """Return a struct of a text's count metrics, ``base_failed``, ``kept`` and ``log_ratio``.

    For null or blank text, all counts and the log-ratio are 0 and the base rules fail. A text
    exactly at a threshold passes it.
    """
    # Pass the model as JSON so that it reaches the JVM in one call and is constant-folded there.
    model = from_json(
        lit(json.dumps([round(x, 4) for x in log_ratios])), "array<double>"
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(null_to_empty(text), lit(_SYMBOL_PATTERN)),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": count_repeated_ngram_words(words),
        }
        log_ratio_sum = aggregate(
            ngram_buckets(words, len(log_ratios)),
            lit(0.0),
            lambda acc, bucket: acc + get(model, bucket),
        )
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            (log_ratio_sum / greatest(2 * size(words) - 1, lit(1))).alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        base_failed = (metrics["n_words"] < thresholds.min_words) | (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * metrics["n_words"]
        )
        return (
            metrics.dropFields("log_ratio")
            .withField("base_failed", base_failed)
            .withField(
                "kept",
                ~base_failed & (metrics["log_ratio"] >= thresholds.min_log_ratio),
            )
            .withField("log_ratio", metrics["log_ratio"])
        )

    return let(let(tokenize(text), compute_metrics), apply_thresholds)


def evaluate_document_quality(
    docs: DataFrame,
    trusted: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`evaluate_text_quality` fields, scored against ``trusted``.

    Only ``text`` affects the result, so null ids and duplicate rows are evaluated normally; other
    columns are ignored. Without trusted text, only the base rules reject documents. Empty input
    produces an empty result.
    """
    result = evaluate_text_quality("text", fit_log_ratios(trusted, docs), thresholds)
    return docs.select("doc_id", inline(array(result)))


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_document_quality`, preserving all columns."""
    return docs.filter(
        evaluate_text_quality("text", fit_log_ratios(trusted, docs), thresholds)["kept"]
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled as high quality and not labelled as toxic.

    A Bloom filter on their ids selects candidates without a shuffle. Its few false positives are
    found from the ids alone, so the texts are joined with those instead of with all the labels.
    """
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    candidates = possible_hits(docs.select("doc_id", "text"), trusted_ids, ["doc_id"])
    false_positives = candidates.select("doc_id").join(
        trusted_ids, "doc_id", "left_anti"
    )
    return exclude_doc_ids(candidates, materialize(false_positives))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on the base rules and on its similarity to the trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_document_quality(
        docs, select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
