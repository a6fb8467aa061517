import math
import os
import random
from fractions import Fraction
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskmetrics.llm import token_counts
from deskmetrics.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from deskmetrics.operators.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, read_rows


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def count_tokens(vocabularies):
    """Return a reference token counter for the default vocabulary, using a different library."""
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_counts_tokens_in_edge_case_texts_without_truncation(
    spark, vocabularies, count_tokens, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>  \n\n",
        "a" + "\n" * 1_200_001 + " b" + " " * 2000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    lengths = token_counts.compute_token_lengths(
        table(spark, rows), str(vocabularies / name)
    )
    assert_same_rows(lengths, [(doc_id, count_tokens(text)) for doc_id, text in rows])


def test_supports_sentencepiece_models_and_rejects_unknown_formats(spark, vocabularies):
    path = str(vocabularies / "piece_bpe_32k.model")
    docs = table(spark, enumerate(EDGE_CASE_TEXTS))
    encode = SentencePieceProcessor(model_file=path).encode
    expected = [
        (doc_id, len(encode(text or ""))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(token_counts.compute_token_lengths(docs, path), expected)
    with pytest.raises(ValueError, match="expected one of"):
        token_counts.compute_token_lengths(docs, "vocabulary.txt")


def test_suffix_sums_give_exact_truncated_totals_and_quantiles(spark, as_if_large):
    lengths = sorted(random.Random(13).choices([0, 1, 2, 7, 7, 7, 20, 33], k=100))
    histogram = length_histogram(
        create_literal_df(spark, [(n,) for n in lengths], "n_tokens bigint")
    )
    limits = range(36)
    quantiles = [0, 0.07, 0.1, 0.5, 0.55, 0.9, 1]
    expected_totals = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert truncated_totals(histogram, limits) == expected_totals
    assert length_quantiles(histogram, quantiles) == {
        q: lengths[max(math.ceil(Fraction(str(q)) * 100) - 1, 0)] for q in quantiles
    }
    for row in histogram.collect():
        longer = [n for n in lengths if n > row.n_tokens]
        assert row[1:6] == (
            lengths.count(row.n_tokens),
            len(longer),
            sum(longer),
            100,
            sum(lengths),
        )
        assert row[6:] == ((100 - len(longer)) / 100, expected_totals[row.n_tokens])


def test_histogram_covers_all_sample_documents(spark, small_desk, count_tokens):
    lengths = [count_tokens(row["text"]) for row in read_rows(small_desk, "documents")]
    histogram = token_counts.token_length_histogram(spark, small_desk)
    expected = [(n, lengths.count(n), sum(lengths)) for n in set(lengths)]
    assert_same_rows(
        histogram.select("n_tokens", "documents", "total_tokens"), expected
    )


def test_empty_input_returns_empty_histogram(spark, vocabularies):
    path = str(vocabularies / token_counts.DEFAULT_VOCABULARY)
    histogram = length_histogram(
        token_counts.compute_token_lengths(table(spark, []), path)
    )
    assert histogram.collect() == []
    assert truncated_totals(histogram, [8]) == {8: 0}
    assert length_quantiles(histogram, [0.5]) == {0.5: None}
