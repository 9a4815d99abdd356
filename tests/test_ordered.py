"""Tests that operators on range-partitioned series match a sequential loop over the whole series."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col

from tests.rows import make_df, collect_rows
from tickloom.operators import ordered
from tickloom.operators.components import connected_components

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def many_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def series():
    """A hot key with a run spanning several slices, a key with a constant value, and single-row keys."""
    rng = random.Random(1)
    values_by_key = {
        "hot": [rng.randrange(3) for _ in range(150)]
        + [7] * 120
        + [rng.randrange(2) for _ in range(130)],
        "flat": [4] * 60,
        **{f"lone{n}": [n] for n in range(20)},
    }
    return {key: list(enumerate(values)) for key, values in values_by_key.items()}


@pytest.fixture(scope="module")
def rows(many_slices, series):
    shuffled = [(key, *point) for key, points in series.items() for point in points]
    random.Random(2).shuffle(shuffled)
    return make_df(many_slices, SCHEMA, shuffled)


def test_hot_key_is_split_into_balanced_slices(rows):
    sizes = Counter(
        collect_rows(
            ordered.assign_slices(rows, ["key"], ["place"]), ordered.SLICE_COLUMN
        )
    )
    assert len(sizes) == 16 and max(sizes.values()) <= 2 * rows.count() / 16


def test_running_aggregates_cover_all_preceding_and_following_rows(rows, series):
    value = col("value")
    aggregated_df = ordered.with_running_aggregates(
        rows,
        ["key"],
        ["place"],
        before={"count": ordered.row_count(), "peak": ordered.highest(value)},
        after={"rest": ordered.total(value), "floor": ordered.lowest(value)},
    )
    expected = []
    for key, points in series.items():
        values = [value for _, value in points]
        for index, value in points:
            before = values[:index]
            after = values[index + 1 :]
            expected.append(
                (
                    key,
                    index,
                    value,
                    index,
                    max(before, default=None),
                    sum(after),
                    min(after, default=None),
                )
            )
    assert sorted(collect_rows(aggregated_df)) == sorted(expected)


def test_filter_with_previous_works_across_slice_boundaries(rows, series):
    filtered_df = ordered.filter_with_previous(
        rows, ["key"], ["place", "value"], col("value") >= col("previous.value")
    )
    expected = [
        (key, b[0], a[0])
        for key, points in series.items()
        for a, b in pairwise(points)
        if b[1] >= a[1]
    ]
    assert sorted(
        collect_rows(filtered_df, "key", "place", "previous.place")
    ) == sorted(expected)


@pytest.mark.parametrize("min_length", [1, 3, 100])
def test_runs_are_merged_across_slices(rows, series, min_length):
    expected = []
    for key, points in series.items():
        for value, run in groupby(points, key=lambda point: point[1]):
            indices = [index for index, _ in run]
            next_index = indices[-1] + 1 if indices[-1] + 1 < len(points) else None
            expected += [
                (key, indices[0], indices[-1], value, len(indices), next_index)
            ] * (len(indices) >= min_length)
    runs_df = ordered.runs(rows, ["key"], ["place"], "value", min_length)
    columns = ("key", "first.place", "last.place", "value", "length", "following.place")
    assert sorted(collect_rows(runs_df, *columns)) == sorted(expected)


def test_connected_components_handles_paths_of_any_length(spark):
    long_path = random.Random(3).sample(range(100, 3100), 3000)
    paths = [long_path, list(range(20)), [50, 51]]
    edges = [tuple(sorted(edge)) for path in paths for edge in pairwise(path)]
    nodes_df = make_df(
        spark, "node int", [(node,) for path in [*paths, [99]] for node in path]
    )
    components_df = connected_components(
        nodes_df, make_df(spark, "low int, high int", edges)
    )
    assert dict(collect_rows(components_df)) == {
        node: min(path) for path in [*paths, [99]] for node in path
    }
