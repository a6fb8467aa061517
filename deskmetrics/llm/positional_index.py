"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a Parquet table of postings ``(term, doc_id, position)``. It is sharded by document and
grouped by term within each shard, so building it needs no shuffle and the posting list of a frequent
term is spread over all shards. It can be persisted and reused for any number of benchmarks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    when,
)

from deskmetrics.llm.bloom import possible_hits
from deskmetrics.llm.text import lower_ascii, tokenize
from deskmetrics.operators.joins import join_null_safe
from deskmetrics.sources.folders import SharedPath
from deskmetrics.sources.sinks import materialize, read_with_schema_of

# Matches a run of digits, letters a-z and non-ASCII characters in lowercased text.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MATCH_COLUMNS = ("phrase_id", "doc_id", "start", "length")


def extract_terms(text: Column) -> Column:
    """Tokenize text into an array of terms, lowercasing A-Z. Null text yields an empty array."""
    return tokenize(lower_ascii(text), TERM_PATTERN)


@dataclass(frozen=True)
class PositionalIndex:
    """The persisted postings of a corpus. Positions are zero-based term offsets."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: SharedPath | str) -> "PositionalIndex":
        """Index every term in ``text`` by ``doc_id`` and write to ``path``, which must not exist."""
        terms = posexplode(extract_terms(col("text"))).alias("position", "term")
        # Sorting by a hash groups the terms just as well, and lets Spark use its radix sort.
        postings = docs.select("doc_id", terms).sortWithinPartitions(F.hash("term"))
        postings.write.parquet(str(path))
        return cls(read_with_schema_of(postings, path))

    @classmethod
    def open(cls, spark: SparkSession, path: SharedPath | str) -> "PositionalIndex":
        """Load an index written by :meth:`build`."""
        return cls(spark.read.parquet(str(path)))

    def document_lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each document with at least one term."""
        return self.postings.groupBy("doc_id").agg(
            (F.max("position") + 1).alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, a materialized table of ``phrase_id`` and array ``terms``.

        Returns ``phrase_id``, ``doc_id``, ``start``, ``length`` and ``exact``. A phrase is anchored
        on an occurrence of its rarest term. It matches if every other term is within ``slop`` of
        its expected position, and is exact if all terms are at their expected positions.

        The posting lists of the two rarest terms are intersected first. The longer lists of the
        other terms are then read only for the few remaining candidate documents.
        """
        terms = posexplode("terms").alias("offset", "term")
        query_terms = phrases.select("phrase_id", size("terms").alias("length"), terms)
        frequencies = materialize(self._lists(query_terms).groupBy("term").count())
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        rank = row_number().over(rarity_window)
        ranked_terms = materialize(
            query_terms.join(frequencies, "term", "left").withColumn("rank", rank)
        )

        candidates = materialize(self._rarest_pairs(ranked_terms, slop))
        remaining_terms = ranked_terms.filter("rank > 2").select(
            "phrase_id", "offset", "term"
        )
        probes = candidates.join(remaining_terms, "phrase_id").withColumn(
            "place", expr("start + offset")
        )
        postings = possible_hits(self._lists(remaining_terms), candidates, ["doc_id"])

        def all_terms_match(condition: Column) -> Column:
            return (
                size(collect_set(when(condition, col("offset")))) == col("length") - 2
            )

        verified_matches = (
            _join_postings_within_slop(probes, postings, slop)
            .groupBy(*_MATCH_COLUMNS)
            .agg(
                all_terms_match(lit(True)).alias("near"),
                all_terms_match(expr("exact AND position = place")).alias("exact"),
            )
            .filter("near")
        )
        return materialize(
            candidates.filter("length <= 2").union(verified_matches.drop("near"))
        )

    def _lists(self, terms: DataFrame) -> DataFrame:
        return possible_hits(self.postings, terms, ["term"])

    def _rarest_pairs(self, ranked_terms: DataFrame, slop: int) -> DataFrame:
        """Find matches of each phrase's two rarest terms; a single term is paired with itself.

        Overlapping phrases often share the same term pair and gap, so pairs are deduplicated first.
        """
        phrase_pairs = (
            ranked_terms.filter("rank <= 2")
            .groupBy("phrase_id", "length")
            .agg(
                min_by("term", "rank").alias("rarest"),
                max_by("term", "rank").alias("term"),
                max_by("offset", "rank").alias("offset"),
                (max_by("offset", "rank") - min_by("offset", "rank")).alias("gap"),
            )
        )
        pair_keys = ["rarest", "term", "gap"]
        distinct_pairs = materialize(phrase_pairs.select(*pair_keys).distinct())
        probes = (
            self._lists(distinct_pairs.select(col("rarest").alias("term")))
            .withColumnsRenamed({"term": "rarest", "position": "anchor"})
            .join(distinct_pairs, "rarest")
            .withColumn("place", expr("anchor + gap"))
        )
        return (
            _join_postings_within_slop(probes, self._lists(distinct_pairs), slop)
            .groupBy(*pair_keys, "doc_id", "place")
            .agg(bool_or(expr("position = place")).alias("exact"))
            .join(phrase_pairs, pair_keys)
            .withColumn("start", expr("place - offset"))
            .select(*_MATCH_COLUMNS, "exact")
        )


def _join_postings_within_slop(
    probes: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join each probe to every ``position`` of its term within ``slop`` of the expected ``place``.

    The range join is binned by position, so the cost per probe does not grow when a document
    repeats a term.
    """
    block_size = 8 * slop + 1
    first_block, last_block = (
        floor((col("position") + shift) / block_size) for shift in (-slop, slop)
    )
    return join_null_safe(
        probes.withColumn("block", floor(col("place") / block_size)),
        postings.withColumn("block", explode(sequence(first_block, last_block))),
        ["doc_id", "block", "term"],
        "inner",
    ).filter(F.abs(col("position") - col("place")) <= slop)
