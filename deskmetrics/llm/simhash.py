"""Near-duplicate detection with SimHash (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the
similarity search, so any number of exact duplicates becomes a single graph node.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    count,
    lit,
    lower,
    lpad,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from deskmetrics.llm.pigeonring import find_spanning_edges
from deskmetrics.llm.tables import pack_rows, read_table, unpack_rows, exclude_doc_ids
from deskmetrics.llm.text import let, lower_ascii, null_to_empty, word_ngrams, tokenize
from deskmetrics.operators.graph import contract_to_stars
from deskmetrics.operators.joins import lookup
from deskmetrics.sources.sinks import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Each long packs eight one-byte counters. Hashes are summed in chunks to avoid overflow.
_BYTE_LSB_MASK = 0x0101010101010101
_HASHES_PER_CHUNK = 127


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the bitwise majority of the shingles' XXH64 hashes as a signed long. Ties give 0."""
    shingle_hashes = let(
        tokenize(lower_ascii(text)),
        lambda words: transform(
            word_ngrams(words, shingle_words, True), lambda s: xxhash64(s)
        ),
    )
    return let(
        shingle_hashes,
        lambda hashes: let(
            _packed_bit_counts(hashes),
            lambda counts: _majority_bits(counts, size(hashes)),
        ),
    )


def _packed_bit_counts(hashes: Column) -> Column:
    """Return eight longs per chunk. Byte b of long s counts the hashes with bit 8b + s set."""

    def count_bits(chunk: Column, shift: int) -> Column:
        return _array_sum(
            chunk, lambda h: shiftrightunsigned(h, shift).bitwiseAND(_BYTE_LSB_MASK)
        )

    starts = sequence(lit(1), size(hashes) + 1, lit(_HASHES_PER_CHUNK))
    chunks = transform(starts, lambda start: F.slice(hashes, start, _HASHES_PER_CHUNK))
    return transform(
        chunks, lambda chunk: array(*(count_bits(chunk, shift) for shift in range(8)))
    )


def _majority_bits(packed_counts: Column, num_hashes: Column) -> Column:
    def get_majority_mask(bit: Column) -> Column:
        def unpack_count(counts: Column) -> Column:
            return call_function(
                "shiftright", counts[bit % 8], bit - bit % 8
            ).bitwiseAND(0xFF)

        has_majority = 2 * _array_sum(packed_counts, unpack_count) > num_hashes
        return call_function("shiftleft", has_majority.cast("bigint"), bit)

    return _array_sum(sequence(lit(0), lit(63)), get_majority_mask)


def _array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + func(x))


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each ``doc_id`` with its ``fingerprint``, its input row count (``rows``) and its
    ``component_id``, the smallest id in the component.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. Documents are
    connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    Matching is case-insensitive for A-Z. A text shorter than a shingle forms a single shingle. Null
    and blank texts have fingerprint zero and are matched normally. Rows with the same id count as
    one document with their minimum fingerprint. A null id matches nothing and has a null
    component. Empty input gives an empty result.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            simhash_fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"), count("*").alias("rows"))
    )
    nodes = materialize(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("documents"))
    )
    components = contract_to_stars(find_spanning_edges(nodes, max_distance))
    duplicate_components = materialize(
        nodes.join(components, "node", "left")
        .filter("documents > 1 OR component IS NOT NULL")
        .select("fingerprint", coalesce("component", "node").alias("component"))
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return lookup(fingerprints, duplicate_components, ["fingerprint"]).select(
        *fingerprints.columns, component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per component from :func:`find_simhash_components`.

    The row with the smallest id is kept, with ties broken by text in ascending order. All rows
    with a null id are kept.
    """
    components = find_simhash_components(docs, shingle_words, max_distance)
    duplicates = materialize(
        components.filter("doc_id != component_id OR doc_id IS NOT NULL AND rows > 1")
    )
    unique_docs = exclude_doc_ids(docs, duplicates.select("doc_id"))
    repeated_representatives = duplicates.filter("doc_id = component_id")
    if repeated_representatives.isEmpty():
        return unique_docs
    deduplicated = (
        pack_rows(docs, "doc_id")
        .join(repeated_representatives, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", null_to_empty("row.text")).alias("row"))
    )
    return unique_docs.union(unpack_rows(deduplicated))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SimHash fingerprint and near-duplicate group of every document."""
    components = find_simhash_components(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )
