"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from lapwise.operators import histograms, picks, unions, windows
from lapwise.operators.components import connected_components
from lapwise.operators.crowding import find_skew_predicate
from lapwise.operators.inversions import count_inversions
from lapwise.operators.joins import as_of_join, join_group
from lapwise.operators.pairs import pairs_within
from lapwise.operators.ridge import fit_crossed_effects
from lapwise.operators.similarity import edit_distance_join
from lapwise.operators.windows import WindowOrdering, block_of
from tests.support import assert_same_rows, edit_distance, make_df, collect_sorted

SCHEMA = "k string, n bigint, x bigint, y bigint"


@pytest.fixture(scope="module")
def groups():
    """Return groups with skewed sizes, the largest under a null key. `n` is unique per group."""
    rng = random.Random(3)
    return {
        key: [
            (key, n, rng.randrange(-20, 20), rng.randrange(40))
            for n in range(-5, size - 5)
        ]
        for key, size in {
            None: 150,
            "large": 33,
            "full": 32,
            "small": 4,
            "single": 1,
        }.items()
    }


@pytest.fixture
def rows(spark, groups):
    return make_df(spark, SCHEMA, [row for group in groups.values() for row in group])


@pytest.fixture(params=["whole", "sliced"])
def crowded(request, rows):
    if request.param == "sliced":
        request.getfixturevalue("crowded_at_ten_rows")
    predicate = find_skew_predicate(rows, ["k"])
    assert (predicate is not None) == (request.param == "sliced")
    return predicate


def test_skew_predicate_matches_only_large_groups(rows, crowded_at_ten_rows):
    skewed_keys = rows.where(find_skew_predicate(rows, ["k"])).select("k").distinct()
    assert collect_sorted(skewed_keys) == [(None,), ("full",), ("large",)]


def test_aggregates_over_preceding_rows(rows, groups, crowded):
    x = col("x")
    result = windows.with_preceding(
        rows,
        WindowOrdering(["k"], ["n"], [block_of("n", 7)], crowded),
        total=windows.sum_of(x),
        lowest=windows.min_of(x),
        highest_odd=windows.max_of(when(x % 2 != 0, x)),
    )
    expected = []
    for group in groups.values():
        for i, row in enumerate(group):
            preceding = [prev_row[2] for prev_row in group[:i]]
            odd = [value for value in preceding if value % 2]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    min(preceding, default=None),
                    max(odd, default=None),
                )
            )
    assert_same_rows(collect_sorted(result), expected)


@pytest.mark.parametrize("slice_size", [1, 2, 7])
def test_trailing_values_span_slice_boundaries(rows, groups, crowded, slice_size):
    ordering = WindowOrdering(["k"], ["n"], [block_of("n", slice_size)], crowded)
    expected = [
        (*row, [prev_row[2] for prev_row in group[: i + 1]][::-1][:4])
        for group in groups.values()
        for i, row in enumerate(group)
    ]
    assert_same_rows(
        collect_sorted(windows.with_trailing_values(rows, ordering, "x", 4, "recent")),
        expected,
    )


def test_trailing_values_preserve_heavily_duplicated_rows(spark):
    n = when(col("id") == 0, 0).when(col("id") <= 250_002, 1).otherwise(2)
    df = spark.range(250_004).select(lit("k").alias("k"), n.alias("n"))
    ordering = WindowOrdering(["k"], ["n"], [col("n")], find_skew_predicate(df, ["k"]))
    counts = (
        windows.with_trailing_values(df, ordering, "n", 3, "recent")
        .groupBy("recent")
        .count()
    )
    assert collect_sorted(counts) == [
        ([0], 1),
        ([1, 0], 1),
        ([1, 1, 0], 1),
        ([1, 1, 1], 250_000),
        ([2, 1, 1], 1),
    ]


def test_inversion_count_matches_strictly_discordant_pairs(rows, groups, crowded):
    before = WindowOrdering(["k"], ["x", "y", "n"], [block_of("x", 3)], crowded)
    after = WindowOrdering(["k"], ["y", "x", "n"], [block_of("y", 3)], crowded)
    expected = [
        (
            key,
            len(group),
            sum((a[2] - b[2]) * (a[3] - b[3]) < 0 for a, b in combinations(group, 2)),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(collect_sorted(count_inversions(rows, before, after)), expected)


def test_ranks_leave_gaps_after_ties_and_skip_nulls(spark, rows, groups):
    null_row = ("small", 99, None, 1)
    ranked = histograms.with_rank(
        rows.union(make_df(spark, SCHEMA, [null_row])),
        ["k"],
        ["x", "y"],
        "rank",
        descending=True,
    )
    expected = [
        (*row, 1 + sum(other[2:] > row[2:] for other in group))
        for group in groups.values()
        for row in group
    ]
    assert_same_rows(collect_sorted(ranked), [*expected, (*null_row, None)])


def test_medians_are_exact(rows, groups):
    expected = [
        (key, float(median(row[2] for row in group))) for key, group in groups.items()
    ]
    assert_same_rows(
        collect_sorted(histograms.medians(rows, ["k"], "x", "median")), expected
    )


def test_run_numbers_use_null_safe_equality(spark):
    values = [None, None, 1, 1, None, 1]
    df = make_df(
        spark, "k int, n int, x int", [(0, n, x) for n, x in enumerate(values)]
    )
    runs = windows.with_run_number(df, ["k"], "n", ["x"], "run")
    assert [run for _, run in collect_sorted(runs, "n run")] == [1, 1, 2, 2, 3, 4]


def test_latest_per_key_keeps_latest_row_with_null_value(spark):
    versions = [(1, 1, "old"), (1, 2, None), (2, 3, "only")]
    df = make_df(spark, "k int, row_id int, x string", versions)
    assert collect_sorted(picks.latest_per_key(df, ["k"], ["x"])) == [
        (1, 2, None),
        (2, 3, "only"),
    ]


def test_join_group_matches_null_keys(rows):
    sizes = rows.groupBy("k").count()
    assert collect_sorted(
        join_group(rows, sizes, ["k"]).select("k", "count").distinct()
    )[0] == (None, 150)


@pytest.mark.parametrize("bucket_width", [1, 10, 10_000])
def test_as_of_join_matches_latest_record_with_unbounded_lookback(spark, bucket_width):
    rng = random.Random(4)
    series = [
        (k, t, rng.choice([None, t]))
        for k in (1, 2)
        for t in rng.sample(range(-50, 50), 9)
    ]
    probes = [(k, t) for k in (1, 2, 3, None) for t in [*range(-60, 60), 10**12, None]]
    joined = as_of_join(
        make_df(spark, "k int, at bigint", probes),
        make_df(spark, "k int, since bigint, value bigint", series),
        ["k"],
        "at",
        "since",
        bucket_width,
    )

    def get_latest_record(key, as_of):
        matches = [
            row[1:]
            for row in series
            if row[0] == key and as_of is not None and row[1] <= as_of
        ]
        return max(matches, default=(None, None))

    assert_same_rows(
        collect_sorted(joined),
        [(*probe, *get_latest_record(*probe)) for probe in probes],
    )


@pytest.mark.parametrize("block_rows", [3, 100])
def test_pairs_within_emits_each_pair_once(rows, groups, block_rows):
    pairs = pairs_within(rows, ["k"], "n", block_rows).selectExpr(
        "k", "a.n AS low", "b.n AS high"
    )
    expected = [
        (key, a[1], b[1])
        for key, group in groups.items()
        if key
        for a, b in combinations(group, 2)
    ]
    assert_same_rows(collect_sorted(pairs), expected)


def test_conform_to_schema_reorders_fills_and_drops_columns(spark):
    df = unions.conform_to_schema(
        make_df(spark, "extra int, b int", [(0, 1)]), "a string, b bigint"
    )
    assert df.dtypes == [("a", "string"), ("b", "bigint")]
    assert collect_sorted(df) == [(None, 1)]


def test_preferred_group_replaces_entire_fallback_group(spark):
    preferred = make_df(spark, "k int, x string", [(1, "new"), (1, "new")])
    fallback = make_df(spark, "k int, x string", [(1, "old"), (2, "old")])
    result = unions.union_with_fallback(preferred, fallback, ["k"])
    assert collect_sorted(result) == [(1, "new"), (1, "new"), (2, "old")]


def test_edit_distance_join_finds_all_matches_across_string_lengths(spark):
    rng = random.Random(5)
    alphabet = "abé🏁"

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    lengths = [0, 1, 2, 3, 5, 8, 46, 47, 48, 49, 50, 51, 120]
    names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    candidates = {(k, name) for k in (1, 2) for name in rng.sample(names, 11)}
    probes = {
        (k, apply_random_edits(name))
        for k in (1, 2)
        for name in names
        for _ in range(8)
    }
    pairs = edit_distance_join(
        make_df(spark, "k int, probe string", list(probes)),
        make_df(spark, "k int, candidate string", list(candidates)),
        ["k"],
        2,
    )
    expected = [
        (k, probe, candidate, distance)
        for k, probe in probes
        for candidate_key, candidate in candidates
        if k == candidate_key and (distance := edit_distance(probe, candidate)) <= 2
    ]
    assert_same_rows(collect_sorted(pairs), expected)


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = range(300)
    star = range(1000, 1100)
    pair = range(2000, 2002)
    edges = [
        *zip(chain, chain[1:]),
        *((1050, n) for n in star),
        tuple(pair),
        tuple(pair),
        (-1, -1),
    ]
    members = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [list(chain), list(star), list(pair)]


def test_crossed_effects_match_closed_form_solution_within_tolerance(spark):
    rng = random.Random(6)
    data = [
        (rng.choice([0, a]), a // 3 + rng.randrange(2), rng.gauss(a, 3))
        for a in range(30)
    ]
    data = [
        (a, b, y + rng.random())
        for a, b, y in data
        for _ in range(rng.randrange(1, 60))
    ]
    design = np.zeros((len(data), 60))
    for row, (a, b, _) in enumerate(data):
        design[row, [a, 30 + b]] = 1
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(60), design.T @ [y for *_, y in data]
    )

    fitted = fit_crossed_effects(
        make_df(spark, "a int, b int, y double", data), 5.0, 1e-3
    )
    for effects, offset in zip(fitted, (0, 30)):
        assert sum(row_count for _, row_count, _ in collect_sorted(effects)) == len(
            data
        )
        for level, _, effect in collect_sorted(effects):
            assert effect == pytest.approx(expected[offset + level], abs=1e-3)
