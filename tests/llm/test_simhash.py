import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from deskmetrics.llm import simhash
from deskmetrics.llm.pigeonring import Ring, find_spanning_edges
from deskmetrics.operators.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower,
    generate_text,
    table,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows


def reference_simhash(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def random_bit_mask(rng: random.Random, num_bits: int) -> int:
    return sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_groups_match_brute_force_comparison(spark, tmp_path):
    rng = random.Random(6)
    texts = [generate_text(rng, 600) for _ in range(30)]
    # Chain small edits so that distant texts are connected only transitively.
    for _ in range(40):
        edited = texts[-1].split(" ")
        edited[rng.randrange(len(edited))] = "edit"
        texts.append(" ".join(edited))
    texts += [texts[0].upper()] * 40 + EDGE_CASE_TEXTS
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_ids = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 4
        for doc_id, root in component_ids.items()
    )
    groups = simhash.near_duplicate_groups(
        spark, write_tables(tmp_path, documents=table(spark, docs))
    )
    assert_same_rows(
        groups, [(n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints]
    )


@pytest.mark.parametrize("corpus_size", [1, 10**5, 10**8, 10**11])
@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_blocking_keys_and_chain_filter_find_all_matches_at_any_corpus_size(
    distance, corpus_size
):
    rng = random.Random(distance)
    ring = Ring(distance)
    bit_counts = [rng.randint(max(distance - 1, 0), distance + 1) for _ in range(3000)]
    differences = np.array(
        [random_bit_mask(rng, num_bits) for num_bits in bit_counts], np.uint64
    )
    matched = np.zeros(len(differences), bool)
    for start, mask in ring.key_masks(corpus_size):
        (candidates,) = np.nonzero(differences & np.uint64(mask) == 0)
        matched[
            candidates[
                ring.linked(np.full(len(candidates), start), differences[candidates])
            ]
        ] = True
    assert matched.tolist() == [num_bits <= distance for num_bits in bit_counts]


def test_blocking_keys_scale_with_corpus_size_and_chain_filter_prunes_candidates():
    ring = Ring(4)
    assert [len(ring.key_masks(10**power)) for power in (3, 6, 8, 10)] == [
        9,
        18,
        45,
        126,
    ]
    two_bits_in_third_segment = np.array([0b11 << 15] * 2, np.uint64)
    assert ring.linked(np.array([0, 3]), two_bits_in_third_segment).tolist() == [1]


def test_large_near_duplicate_cluster_is_split_without_emitting_all_pairs(
    spark, as_if_large
):
    rng = random.Random(7)
    base_fingerprint = rng.getrandbits(64)
    cluster = {
        base_fingerprint ^ random_bit_mask(rng, rng.choice([2, 2, 5, 6]))
        for _ in range(1500)
    }
    fingerprints = dict(enumerate(cluster | {rng.getrandbits(64) for _ in range(500)}))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes = create_literal_df(spark, signed_rows, "node int, fingerprint bigint")
    edges = find_spanning_edges(nodes, 4, block_size=100).collect()
    pairs = find_close_pairs(fingerprints, 4)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 10


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(8), 100)
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (3, text),
        (4, "alone"),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs = table(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "fingerprint"),
        [(n, "extra") for n in (2, 4, 5, None)],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_simhash_components(table(spark, [])).collect() == []
