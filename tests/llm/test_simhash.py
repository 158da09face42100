"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from metermill.llm import queries, simhash
from metermill.llm.components import connected_components
from metermill.operators import lookups
from metermill.operators.frames import create_small_df
from tests.llm.helpers import row_multiset, components, ngrams, tokenize_whitespace

MASK_64_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = tokenize_whitespace(text)
    shingles = ngrams(words, min(4, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_near_duplicates(fingerprints, max_distance: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = [
        (a, b) for a, b in pairs if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def test_groups_match_all_pairs_reference(spark, corpus, corpus_dir):
    doc_fingerprints = [
        (doc["doc_id"], reference_simhash(doc["text"])) for doc in corpus["documents"]
    ]
    groups = group_near_duplicates([fp for _, fp in doc_fingerprints])
    expected = Counter()
    for doc_id, fp in doc_fingerprints:
        members = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in groups[fp] and other_id is not None
        ]
        expected[doc_id, f"{fp:016x}", min(members, default=None)] += 1
    assert row_multiset(queries.simhash_groups(spark, corpus_dir)) == expected
    assert max(map(len, groups.values())) > 1


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**11])
@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_near_duplicates_match_under_at_least_one_block_mask(
    n_fingerprints, max_distance
):
    masks = simhash.choose_block_masks(n_fingerprints, max_distance)
    rng = random.Random(1)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(mask & flipped_bits == 0 for mask in masks)
    assert (
        n_fingerprints / 2 ** min((mask & MASK_64_BITS).bit_count() for mask in masks)
        < 500
    )


def test_tiled_comparison_of_dense_cluster_yields_sparse_edges(spark, spread_out):
    rng = random.Random(2)
    cluster = {-(2**62) ^ rng.getrandbits(10) for _ in range(900)}
    chain = [(1 << 4 * step) - 1 for step in range(15)]
    fingerprints = [
        *cluster,
        *chain,
        chain[-1] ^ 31 << 58,
        *(rng.getrandbits(63) for _ in range(300)),
    ]
    distinct_df = create_small_df(spark, zip(fingerprints), "fingerprint long")
    edges = set(
        row_multiset(simhash.find_spanning_edges(distinct_df, 4, tile_size=100))
    )
    assert components(fingerprints, edges) == group_near_duplicates(fingerprints)
    assert len(edges) < 10 * len(cluster)


def test_connected_components_of_chain_star_and_pair(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1000, 1000 + n) for n in range(200)]
        + [(-1, -2)]
    )
    labels = dict(
        connected_components(
            create_small_df(spark, edges, "left long, right long")
        ).collect()
    )
    actual = {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    }
    assert actual == components({node for edge in edges for node in edge}, edges)
