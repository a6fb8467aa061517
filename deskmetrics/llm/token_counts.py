"""Exact corpus token counts, computed from a histogram of document token lengths.

Each text is tokenized once and only its length is kept. A corpus of T tokens has at most about
sqrt(2T) distinct lengths, so the histogram is small. Its suffix sums give exact totals, quantiles
and token counts after truncation to any context limit.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    min_by,
    when,
)

from deskmetrics.llm.prefix_sums import with_prefix_sums
from deskmetrics.llm.tables import read_table
from deskmetrics.llm.text import null_to_empty
from deskmetrics.sources.sinks import materialize, collect_aggregates

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# The lookahead above overflows the regex engine's stack on very long non-trailing whitespace runs.
# The pattern already splits before a run's last character, so it is safe to chunk the text there.
_LONG_WHITESPACE_RE = re.compile(r"[^\S\x1c-\x1f]{1000,}")

TokenCounter = Callable[[str], int]


def _load_tiktoken_counter(vocabulary: bytes) -> TokenCounter:
    import tiktoken

    entries = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        matches = _LONG_WHITESPACE_RE.finditer(text) if len(text) > 100_000 else ()
        bounds = [
            0,
            *(match.end() - 1 for match in matches if match.end() < len(text)),
            len(text),
        ]
        return sum(
            len(encoding.encode_ordinary(text[a:b])) for a, b in zip(bounds, bounds[1:])
        )

    return count_tokens


def _load_huggingface_counter(vocabulary: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(vocabulary: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}


def compute_token_lengths(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, the token count of its full ``text``.

    The vocabulary is a ``.tiktoken``, ``.json`` or ``.model`` file that is read on the driver and
    shipped in the task closure. No special tokens are added, and any in the input are encoded as
    ordinary text. Null and empty texts have 0 tokens. Duplicate rows and null ids are counted
    normally, and other columns are ignored.
    """
    path = Path(vocabulary_path)
    if path.suffix not in _COUNTER_LOADERS:
        raise ValueError(f"{path.name}: expected one of {', '.join(_COUNTER_LOADERS)}")
    load_counter = _COUNTER_LOADERS[path.suffix]
    vocabulary = path.read_bytes()

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_tokens = load_counter(vocabulary)
        for batch in batches:
            lengths = pa.array(
                [count_tokens(text.as_py()) for text in batch["text"]], pa.int64()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

    schema = docs.select("doc_id").schema.toNullable().add("n_tokens", "long")
    return docs.select("doc_id", null_to_empty("text").alias("text")).mapInArrow(
        count_batch_tokens, schema
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``. Empty input gives no rows.

    - ``documents``: number of documents with exactly this length.
    - ``longer_documents``, ``longer_tokens``: number of longer documents and their token total.
    - ``quantile``: fraction of documents with at most this length.
    - ``truncated_tokens``: token total if every document is truncated to this length.
    - ``total_documents``, ``total_tokens``: corpus-wide totals.
    """
    counts = materialize(lengths.groupBy("n_tokens").agg(count("*").alias("documents")))
    tokens = col("n_tokens") * col("documents")
    totals = collect_aggregates(
        counts, total_documents=F.sum("documents"), total_tokens=F.sum(tokens)
    )
    suffix_sums = {"longer_documents": col("documents"), "longer_tokens": tokens}
    truncated_tokens = expr(
        "total_tokens - longer_tokens + n_tokens * longer_documents"
    )
    return (
        with_prefix_sums(counts, [desc("n_tokens")], **suffix_sums)
        .withColumns(
            {name: lit(total).cast("bigint") for name, total in totals.items()}
        )
        .withColumn(
            "quantile", expr("(total_documents - longer_documents) / total_documents")
        )
        .withColumn("truncated_tokens", truncated_tokens)
    )


def length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> dict[float, int | None]:
    """Return the smallest length that reaches each quantile, or None if there are no documents."""
    cumulative_docs = col("total_documents") - col("longer_documents")
    agg_exprs = []
    for quantile in quantiles:
        fraction = Fraction(quantile).limit_denominator(10**6)
        reaches_quantile = (
            cumulative_docs * fraction.denominator
            >= col("total_documents") * fraction.numerator
        )
        agg_exprs.append(F.min(when(reaches_quantile, col("n_tokens"))))
    return dict(zip(quantiles, histogram.agg(array(*agg_exprs)).first()[0]))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> dict[int, int]:
    """Return the total token count after truncating every document to each context limit."""
    agg_exprs = []
    for limit in limits:
        # Start from the next observed length and subtract its excess once per truncated document.
        excess = greatest(col("n_tokens") - limit, lit(0))
        total = col("truncated_tokens") - excess * (
            col("documents") + col("longer_documents")
        )
        is_candidate = (col("n_tokens") >= limit) | (col("longer_documents") == 0)
        agg_exprs.append(
            coalesce(min_by(total, when(is_candidate, col("n_tokens"))), lit(0))
        )
    return dict(zip(limits, histogram.agg(array(*agg_exprs)).first()[0]))


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count documents by token length, with totals, quantiles and truncated totals.

    The vocabulary defaults to the byte-level BPE file in the ``TOKENIZER_DIR`` directory.
    """
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    return length_histogram(
        compute_token_lengths(read_table(spark, data_dir, "documents"), path)
    )
