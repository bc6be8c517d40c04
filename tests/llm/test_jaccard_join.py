"""Tests for the Jaccard join against an all-pairs reference, and for its candidate pruning."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.llm import jaccard_join
from lapwise.llm.segment_index import screen_candidates
from lapwise.llm.shingle_sets import SimilarityConfig, Segmented, ShingleSets
from tests.llm.support import (
    to_multiset,
    documents,
    ascii_lower,
    odd_documents,
    generate_text,
    split_words,
)

SIMILARITY_MEASURE = SimilarityConfig(4, Fraction(85, 100))


def extract_shingles(text, size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def reference_jaccard_groups(rows, size, percent):
    shingle_sets = [extract_shingles(text, size) for _, text in rows]
    groups = np.arange(len(rows))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            groups[groups == groups[j]] = groups[i]
    min_doc_ids = {}
    for (doc_id, _), group in zip(rows, groups):
        if doc_id is not None:
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    return Counter(
        (row[0], len(shingles), min_doc_ids.get(g))
        for row, shingles, g in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate star- and chain-shaped clusters of edited texts of varying length.

    Some clusters share a common footer.
    """
    rng, texts = random.Random(seed), []
    for length in [*range(1, 24), *range(30, 42), 64, 68, 72, 128, 135, 150, 260, 530]:
        variants = [
            generate_text(1000 + length, length)
            + f" {generate_text(0, 40)}" * (length % 5 == 0)
        ]
        for _ in range(7):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 2 + length // 25), rng
                )
            )
        texts += variants[rng.randrange(2) :]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "size, percent, tile", [(4, 85, 10**5), (5, 80, 150), (1, 45, 500)]
)
def test_groups_match_reference_for_edge_cases_and_edited_texts(
    spark, size, percent, tile
):
    rows = odd_documents() + generate_near_duplicates(seed=size)
    result_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, rows), size, percent, tile
    )
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert to_multiset(result_df) == reference_jaccard_groups(rows, size, percent)


def test_large_cluster_without_base_text_matches_reference(spark):
    rng = random.Random(5)
    base_text = generate_text(7, 200)
    variants = [
        apply_random_edits(base_text, rng.randint(3, 9), rng) for _ in range(300)
    ]
    variants += [
        apply_random_edits(text, 2, rng) for text in variants[:100]
    ] + variants[:1] * 200
    rows = list(enumerate(variants))
    expected = reference_jaccard_groups(rows, 4, 85)
    assert 20 < len({component for *_, component in expected}) < 280
    assert (
        to_multiset(
            jaccard_join.find_near_duplicate_groups(documents(spark, rows), 4, 85, 8000)
        )
        == expected
    )


def test_similarity_threshold_is_inclusive_across_bands(spark):
    words = generate_text(1, 300).split()
    other_words = generate_text(2, 300).split()
    cases = [(words, 140), (words, 119), (other_words, 140), (other_words, 118)]
    rows = [
        (i, " ".join(tokens[: n_shingles + 3]))
        for i, (tokens, n_shingles) in enumerate(cases)
    ]
    result_df = jaccard_join.find_near_duplicate_groups(documents(spark, rows), 4, 85)
    assert sorted(to_multiset(result_df)) == [
        (0, 140, 0),
        (1, 119, 0),
        (2, 140, 2),
        (3, 118, 3),
    ]


def test_allocation_prefers_second_unit_on_rare_segment_to_probing_frequent_one():
    segmented = Segmented.of(
        ShingleSets([generate_text(1, 19).encode()], SIMILARITY_MEASURE)
    )
    assert (segmented.segments.tolist(), segmented.needed.tolist()) == ([3], [3])
    assert segmented.allocate(np.array([900, 1, 8]), np.array([0, 4, 50])).tolist() == [
        0,
        2,
        1,
    ]


def test_screening_prunes_most_texts_that_only_share_a_footer(spark):
    rows = [
        (i, f"{generate_text(i, 100 + i)} {generate_text(-1, 40)}")
        for i in range(2, 300)
    ]
    assert (
        screen_candidates(documents(spark, rows), SIMILARITY_MEASURE)
        .where("unsettled")
        .count()
        < len(rows) / 4
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAb \n", max_size=40), min_size=1, max_size=6), st.integers(1, 5)
)
def test_shingle_set_sizes_and_overlaps_match_reference(texts, size):
    shingle_sets = ShingleSets(
        [text.encode() for text in texts],
        SIMILARITY_MEASURE._replace(shingle_words=size),
    )
    encoded_sets = [
        set(part) for part in np.split(shingle_sets.shingles, shingle_sets.starts[1:])
    ]
    reference_sets = [extract_shingles(text, size) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (encoded_sets, reference_sets)
    )
    assert actual == expected


def test_deletion_keys_include_key_of_text_with_one_less_shingle():
    text = generate_text(3, 60)
    pair = [text.encode(), text.rpartition(" ")[0].encode()]
    longer, shorter = (
        Segmented.of(ShingleSets([encoded], SIMILARITY_MEASURE)) for encoded in pair
    )
    (changed_key,) = set(shorter.keys) - set(longer.keys)
    assert changed_key in longer.shorter_keys


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard_join.find_near_duplicate_groups(documents(spark, []), min_percent=0)
