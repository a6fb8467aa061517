import random

import pytest

from deskmetrics.llm.copy_weights import FULL_WEIGHT, downweight_duplicates
from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows


def test_shared_footer_does_not_affect_duplicate_detection(spark):
    rng = random.Random(14)
    footer = generate_text(rng, 30)
    duplicate_text, *unique_texts = [
        f"{generate_text(rng, 170)}\n{footer}" for _ in range(200)
    ]
    docs = table(spark, enumerate([duplicate_text] * 64 + unique_texts))
    expected = [(duplicate_text, FULL_WEIGHT // 64)] * 64 + [
        (text, FULL_WEIGHT) for text in unique_texts
    ]
    assert_same_rows(downweight_duplicates(docs), expected)


@pytest.mark.usefixtures("as_if_large", "jvm_only")
def test_preserves_short_and_blank_texts_without_broadcast(spark):
    full_weight_texts = [None, None, "", " ", "again and " * 50]
    duplicate_texts = ["one", "two words"] * 4
    expected = [(text, FULL_WEIGHT) for text in full_weight_texts]
    expected += [(text, FULL_WEIGHT // 4) for text in duplicate_texts]
    assert_same_rows(
        downweight_duplicates(
            table(spark, enumerate(full_weight_texts + duplicate_texts))
        ),
        expected,
    )
