from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, desc, lit, lpad, octet_length, xxhash64

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm.sharding import assign_shards, write_shards
from tickloom.workspace import MAX_BROADCAST_BYTES

parametrize_join_strategies = pytest.mark.parametrize(
    "broadcast_bytes", [MAX_BROADCAST_BYTES, 0]
)


def reference_shards(rows, max_bytes, prefix=""):
    if sum(size for _, _, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: prefix for doc_id, _, _ in rows}
    children = (
        ([row for row in rows if row[1][len(prefix)] == bit], prefix + bit)
        for bit in "01"
    )
    left, right = (
        reference_shards(child_rows, max_bytes, child_prefix)
        for child_rows, child_prefix in children
    )
    return left | right


@parametrize_join_strategies
def test_shards_match_recursive_bucket_splitting(spark, broadcast_bytes):
    docs = documents(
        spark, [(i, generate_text(i, i % 30 if i % 200 else 400)) for i in range(1500)]
    )
    hashed_rows = docs.select(
        "doc_id", lpad(F.bin(xxhash64("doc_id")), 64, "0"), octet_length("text")
    ).collect()
    sharded_df = assign_shards(docs, 1000, broadcast_bytes=broadcast_bytes)
    assert dict(
        sharded_df.select("doc_id", "shard_prefix").collect()
    ) == reference_shards(hashed_rows, 1000)
    assert (
        "Python"
        not in (plan := sharded_df._jdf.queryExecution().executedPlan().toString())
        and "Arrow" not in plan
    )
    assert (
        broadcast_bytes or "Generate" not in plan
    ), "texts must not be multiplied before a shuffle"


@parametrize_join_strategies
def test_hot_key_is_split_and_only_single_row_shards_exceed_limit(
    spark, broadcast_bytes
):
    rows = (
        make_edge_case_rows()
        + [(7, "the same row")] * 900
        + [(None, f"no id {i}") for i in range(300)]
    )
    docs = documents(spark, rows).withColumn("shard_id", lit("old"))
    sharded_df = assign_shards(docs, 1000, broadcast_bytes=broadcast_bytes)
    shards = defaultdict(list)
    for row in (result := sharded_df.collect()):
        shards[row.shard_prefix].append(row)
    assert sort_rows([(row.doc_id, row.text) for row in result]) == sort_rows(rows)
    assert (
        set(CONFLICTING_COLUMN_NAMES) <= set(sharded_df.columns)
        and sharded_df.columns.count("shard_id") == 1
    )
    for prefix, shard_rows in shards.items():
        size = sum(len((row.text or "").encode()) for row in shard_rows)
        shard_metadata = {
            (row.shard_bytes, row.shard_id, row.shard_depth) for row in shard_rows
        }
        assert shard_metadata == {(size, int(f"1{prefix}", 2), len(prefix))}
        assert size <= 1000 or len(shard_rows) == 1
        assert not any(other.startswith(prefix) for other in shards if other != prefix)


def test_writes_one_file_per_shard(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(i, generate_text(i, 20)) for i in range(50)]), 2000
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert (
        len(list(tmp_path.glob("shards/*/*.parquet")))
        == sharded_df.select("shard_id").distinct().count()
        > 2
    )
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 50


def test_hot_key_shards_are_independent_of_row_order_and_partitioning(spark):
    rows = (
        [(7, "the same row")] * 200
        + [(7, f"row {i}") for i in range(200)]
        + [(None, generate_text(1, 30))] * 9
    )
    docs = documents(spark, rows).withColumn("tags", create_map(lit("lang"), "lang"))
    baseline, repartitioned = (
        sort_rows(
            assign_shards(df, 1000).select(
                "doc_id", "text", "lang", "source", "shard_id"
            )
        )
        for df in (
            docs,
            docs.repartition(5, "source").sortWithinPartitions(desc("text")),
        )
    )
    assert baseline == repartitioned and len({row[-1] for row in baseline}) > 4


def test_edge_case_rows_round_trip_through_sorted_files(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, make_edge_case_rows()), 4000)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert written_df.dtypes == sharded_df.dtypes and sort_rows(
        written_df
    ) == sort_rows(sharded_df)
    for file in tmp_path.glob("shards/*/*.parquet"):
        ids = pq.ParquetFile(file).read()["doc_id"].drop_null().to_pylist()
        assert ids == sorted(ids)


def test_handles_empty_input(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []))
    assert (
        sharded_df.count()
        == write_shards(sharded_df, str(tmp_path / "shards")).count()
        == 0
    )
