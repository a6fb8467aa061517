"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices.

Lines are counted by a 128-bit hash, and only the positions to drop are joined back to each document,
so the full text is shuffled at most once. The join is salted for lines that most documents share.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from deskmetrics.llm.tables import pack_rows, read_table, unpack_rows
from deskmetrics.llm.text import (
    WHITESPACE,
    let,
    split_lines,
    lower_ascii,
    null_to_empty,
)
from deskmetrics.operators.joins import join_null_safe, lookup
from deskmetrics.sources.sinks import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_TEXT_KEYS = ("doc_id", "text_hash")


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove shared lines from ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A normalized line of at least
    ``min_chars`` characters found in at least ``min_documents`` distinct ids is kept only in the
    largest ``doc_id``, including any repeats there. All other lines keep their content and order.

    Every row is returned, with empty text if all its lines are removed. Null text stays null and,
    like empty text, counts as one line. Duplicate rows count as one document and get the same
    result. Rows with a null id have shared lines removed but do not count towards
    ``min_documents``. The two counts overwrite columns of the same name; other columns pass
    through. Empty input produces an empty result.
    """
    packed_df = pack_rows(docs, "doc_id", xxhash64("text").alias("text_hash"))
    line_keys = transform(
        split_lines(lower_ascii(col("row.text"))),
        lambda line: btrim(line, lit(WHITESPACE)),
    )
    lines = materialize(
        packed_df.select(*_TEXT_KEYS, posexplode(line_keys).alias("position", "key"))
        .filter(length("key") >= min_chars)
        .select(*_TEXT_KEYS, "position", unhex(md5("key")).alias("line_hash"))
    )
    shared_lines = materialize(
        lines.groupBy("line_hash")
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    removals_df = materialize(
        lookup(lines, shared_lines, ["line_hash"])
        .filter("keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper")
        .groupBy(*_TEXT_KEYS)
        .agg(collect_set("position").alias("dropped"))
    )
    text = col("row.text")
    drop_positions = col("dropped")
    return unpack_rows(
        join_null_safe(packed_df, removals_df, _TEXT_KEYS, "left"),
        text=when(drop_positions.isNull(), text).otherwise(
            _remove_lines(text, drop_positions)
        ),
        n_lines=size(split_lines(text)).cast("bigint"),
        n_dropped=coalesce(array_size(drop_positions), lit(0)).cast("bigint"),
    )


def _remove_lines(text: Column, drop_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return concat_ws("\n", transform(keep_positions, lambda i: get(lines, i)))

    return let(split_lines(text), join_remaining_lines)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of shared lines removed per document and a hash of the remaining text."""
    deduplicated_df = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)
