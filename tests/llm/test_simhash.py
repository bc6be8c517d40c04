"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from lapwise.llm import queries, simhash
from lapwise.llm.corpus import working_tables
from tests.llm.support import (
    assert_rows_unchanged,
    to_multiset,
    documents,
    ascii_lower,
    odd_documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import make_df

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and groups[
            a
        ] is not groups[b]:
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return [
        (
            doc_id,
            fingerprint,
            min({rows[member][0] for member in group} - {None}, default=None),
        )
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    ]


def generate_edit_chain(count):
    """Yield successive versions of a text, each one word apart, so that groups form chains."""
    words = generate_text(9, 500).split()
    rng = random.Random(9)
    for version in range(count):
        words[rng.randrange(len(words))] = f"edit{version}"
        yield 1000 - version, " ".join(words)


def test_groups_match_reference_for_edge_cases_and_edit_chains(spark):
    rows = [*odd_documents(), *generate_edit_chain(60)]
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    expected = reference_duplicate_groups(rows)
    assert Counter(
        (doc_id, fingerprint & UINT64_MASK, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(expected)
    pairs = combinations(expected, 2)
    assert any(a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2 for a, b in pairs)


def test_sample_corpus_matches_reference(spark, medium_data):
    expected = reference_duplicate_groups(
        read_sample_rows(medium_data, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.near_duplicates(spark, medium_data)) == Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


@pytest.mark.parametrize("distance, bucket_rows", [(2, 1), (3, 20), (0, 1)])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, distance, bucket_rows):
    rng = random.Random(distance)
    bit_masks = [
        -(2**63),
        *(1 << bit for bit in (0, 1, 5, 10, 15, 20, 25, 30, 31, 45, 60)),
    ]
    fingerprints = sorted(
        {12345 ^ sum(rng.sample(bit_masks, rng.randrange(6))) for _ in range(150)}
    )
    with working_tables(spark, "pairs") as materialize:
        fingerprints_df = make_df(
            spark,
            "fingerprint bigint",
            [(fingerprint,) for fingerprint in fingerprints],
        )
        actual = set(
            to_multiset(
                simhash._find_candidate_pairs_within_distance(
                    fingerprints_df, distance, bucket_rows, materialize
                )
            )
        )
    pairs = combinations(fingerprints, 2)
    assert actual == {
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    }


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    rows = [
        (4, text),
        (2, text.upper()),
        (2, text.upper()),
        (None, text),
        (2, other_text),
        (None, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert_rows_unchanged(
        deduplicated_df, [(2, text.upper()), (2, other_text), (None, "")]
    )


def test_rejects_invalid_max_distance(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicate_groups(documents(spark, []), max_distance=64)
