"""Detect and remove training documents that have n-gram overlap with a benchmark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from deskmetrics.llm.positional_index import PositionalIndex, extract_terms
from deskmetrics.llm.tables import read_table, exclude_doc_ids
from deskmetrics.llm.text import let, word_ngrams
from deskmetrics.operators.joins import join_null_safe
from deskmetrics.sources.folders import temporary_folder
from deskmetrics.sources.sinks import materialize

NGRAM_SIZE = 13
MIN_HIT_PERCENT = 5
SLOP = 2


def find_benchmark_matches(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = NGRAM_SIZE,
    slop: int = SLOP,
) -> DataFrame:
    """Find all matches in the indexed corpus for n-grams from the ``text`` of ``items``.

    Returns ``doc_id``, ``item_id``, ``start``, ``length`` and ``exact``; see
    :meth:`PositionalIndex.search`. An item shorter than ``window_words`` yields one n-gram, and a
    null or blank item yields none. N-grams shared by several items are searched only once.
    """
    phrase = explode(
        let(
            extract_terms(col("text")),
            lambda terms: word_ngrams(terms, window_words, True),
        )
    )
    item_phrases = materialize(
        items.select("item_id", phrase.alias("phrase")).distinct()
    )
    phrases = materialize(
        item_phrases.select("phrase")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    matches = index.search(
        phrases.select("phrase_id", split("phrase", " ").alias("terms")), slop
    )
    return matches.join(item_phrases.join(phrases, "phrase"), "phrase_id").select(
        "doc_id", "item_id", "start", "length", "exact"
    )


def measure_contamination(
    docs: DataFrame,
    items: DataFrame,
    index: PositionalIndex | None = None,
    window_words: int = NGRAM_SIZE,
    slop: int = SLOP,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure each row's coverage by exact matches from :func:`find_benchmark_matches`.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (matched word positions), ``item_ids`` (exact
    matches), ``near_item_ids`` (matched only within ``slop``) and ``contaminated``, which is true
    when there are hits and they cover at least ``min_hit_percent`` of the words. If no ``index`` of
    ``docs`` is given, one is built in a temporary folder and deleted afterwards.

    Null and blank texts have no words and are clean, as are all documents if ``items`` is empty.
    Rows with the same id, including null, are indexed as one document and share its result, so
    duplicate rows or items do not affect it. An item with a null id contributes hits but is not
    listed. Other columns are ignored, and empty ``docs`` produce an empty result.
    """
    with temporary_folder(docs.sparkSession, "postings") as folder:
        index = index or PositionalIndex.build(docs, folder)
        matches = find_benchmark_matches(index, items, window_words, slop)
        lengths = materialize(index.document_lengths())

    spans = collect_set(when(col("exact"), struct("start", "length")))
    hit_positions = transform(
        spans, lambda s: sequence(s["start"], s["start"] + s["length"] - 1)
    )
    exact_item_ids = collect_set(when(col("exact"), col("item_id")))
    aggregates = {
        "hit_words": array_distinct(flatten(hit_positions)),
        "item_ids": exact_item_ids,
        "near_item_ids": array_except(collect_set("item_id"), exact_item_ids),
    }
    hits = matches.groupBy("doc_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    report = join_null_safe(docs.select("doc_id"), lengths, ["doc_id"], "left")
    report = join_null_safe(report, hits, ["doc_id"], "left").select(
        "doc_id",
        coalesce("n_words", lit(0)).cast("bigint").alias("n_words"),
        *(sort_array(coalesce(name, array())).alias(name) for name in aggregates),
    )
    hit_count = size("hit_words").cast("bigint")
    return report.withColumn(
        "contaminated",
        (hit_count > 0) & (100 * hit_count >= min_hit_percent * col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    index: PositionalIndex | None = None,
    window_words: int = NGRAM_SIZE,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, preserving all columns."""
    report = measure_contamination(docs, items, index, window_words, 0, min_hit_percent)
    return exclude_doc_ids(
        docs, materialize(report.filter("contaminated").select("doc_id").distinct())
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with the benchmark, and which items match."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )
