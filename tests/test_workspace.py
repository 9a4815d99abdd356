"""Tests for materializing intermediate DataFrames in the shared workspace directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tickloom.workspace import materialize_to_parquet, temporary_steps


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_temporary_steps_deletes_only_files_created_in_its_scope(spark):
    before_df = materialize_to_parquet(spark.range(3))
    with temporary_steps(spark):
        outer_df = materialize_to_parquet(spark.range(4))
        with temporary_steps(spark):
            inner_files = list_input_files(materialize_to_parquet(spark.range(5)))
        assert inner_files and not any(map(Path.exists, inner_files))
        assert outer_df.count() == 4
    after_df = materialize_to_parquet(spark.range(6))
    assert not any(map(Path.exists, list_input_files(outer_df)))
    assert (before_df.count(), after_df.count()) == (3, 6)


def test_temporary_steps_cleans_up_on_exception(spark):
    with pytest.raises(KeyError), temporary_steps(spark):
        files = list_input_files(materialize_to_parquet(spark.range(3)))
        raise KeyError
    assert files and not any(map(Path.exists, files))


def test_materialize_preserves_column_names_with_special_characters(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a.b", "c`d", "e f"])
    materialized_df = materialize_to_parquet(df)
    assert (materialized_df.columns, materialized_df.collect()) == (
        df.columns,
        df.collect(),
    )
