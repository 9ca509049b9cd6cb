"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate grouping, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from deskline.llm.gray_index import GrayIndex, gray_rank
from deskline.llm.simhash import (
    SimHashRules,
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from deskline.sources.tables import create_local_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def generate_fingerprint_chains(seed: int, count: int) -> list[int]:
    """Generate chains of fingerprints with steps on both sides of the 4-bit Hamming distance threshold."""
    rng, fingerprints = random.Random(seed), [0, -1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5, 30]))
        )
        fingerprints.append(to_signed_int64(rng.choice(fingerprints) ^ flip_mask))
    return sorted(set(fingerprints))


@given(st.integers(0, 999), st.integers(0, 6))
def test_gray_index_close_pairs_match_brute_force_per_key(seed, max_distance):
    fingerprints = generate_fingerprint_chains(seed, 3 + seed % 70)
    keys = sorted(random.Random(seed).choices(range(3), k=len(fingerprints)))
    batches = GrayIndex(np.array(keys), np.array(fingerprints)).close_pairs(
        max_distance
    )
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        [a, b]
        for a, b in pairs
        if keys[a] == keys[b]
        and hamming_distance(fingerprints[a], fingerprints[b]) <= max_distance
    ]
    assert sorted(pair for batch in batches for pair in batch.T.tolist()) == expected


def test_gray_rank_inverts_gray_code(session):
    ranks = [0, 1, 2, 3, 77, 2**63 - 1, 2**63, 2**64 - 1]
    codes_df = create_local_df(
        session, [(to_signed_int64(rank ^ rank >> 1),) for rank in ranks], "code long"
    )
    assert [
        row[0] + 2**63 for row in codes_df.select(gray_rank(col("code"))).collect()
    ] == ranks


def test_edges_preserve_components_when_hot_keys_span_many_pages(shuffling):
    fingerprints = generate_fingerprint_chains(1, 400)
    fingerprints_df = create_local_df(
        shuffling, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        build_fingerprint_edges(fingerprints_df, SimHashRules(page_rows=16))
    )
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


def test_edges_preserve_components_with_wider_keys_for_large_max_distance(session):
    fingerprints = generate_fingerprint_chains(2, 150)
    fingerprints_df = create_local_df(
        session, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        build_fingerprint_edges(
            fingerprints_df, SimHashRules(max_distance=20, page_rows=64)
        )
    )
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 20
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


def test_near_duplicate_groups_match_brute_force(shuffling):
    edited_texts = [
        f"{generate_text(seed % 3, 200)} {generate_text(seed, seed % 7)}"
        for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b  C",
        "a\nb c",
        "É",
        "é",
        "one two three four five",
        *edited_texts,
    ]
    fingerprints = list(map(fingerprint, texts))
    close_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    group_ids = find_connected_components(range(len(texts)), close_pairs)
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    groups_df = group_near_duplicates(
        add_conflicting_columns(
            create_documents(shuffling, texts), "fingerprint", "group"
        )
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, value, group_ids[doc_id]) for doc_id, value in enumerate(fingerprints)
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(any_size):
    rows = [(5, "same text"), (5, "same text"), (None, "same text"), (5, "other words")]
    rows += [(None, "no id"), (9, ""), (8, None)]
    docs_df = add_conflicting_columns(
        create_documents_with_ids(any_size, rows), "identity", "row", "fingerprint"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        collect_sorted_rows(deduped_df, "doc_id", "text"),
        [(5, "same text"), (5, "other words"), (None, "no id"), (8, None)],
    )


def test_empty_input_returns_no_groups(session):
    assert group_near_duplicates(create_documents(session, [])).isEmpty()
