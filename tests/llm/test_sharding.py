"""Tests for shard assignment and the balance and stability of its lookup table."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from adfunnel.llm.queries import sharded_documents
from adfunnel.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, documents, with_extra_columns


def test_slots_are_evenly_distributed_across_shards():
    assert set(Counter(build_lookup_table(range(64), 65_537)).values()) == {1024, 1025}
    assert sorted(build_lookup_table([9, 4, 4, 7], 3)) == [4, 7, 9]


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(50), 65_537)
    after = build_lookup_table(set(range(50)) - {17}, 65_537)
    assert sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * 65_537


@pytest.mark.parametrize(
    ("shards", "size"),
    [(range(4), 65_536), (range(8), 7), ([], 7), (range(4), 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_writes_each_document_once_to_its_assigned_shard(spark, small_data, tmp_path):
    sharded_df = sharded_documents(spark, small_data)
    lookup_table = build_lookup_table(range(64), 65_537)
    manifest = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.drop("shard"), spark.read.parquet(f"{small_data}/documents.parquet")
    )
    rows = written_df.select(xxhash64(col("doc_id").cast("string")), "shard").collect()
    assert all(
        lookup_table[key_hash % len(lookup_table)] == shard for key_hash, shard in rows
    )
    assert {row.shard: row.documents for row in manifest} == Counter(
        shard for _, shard in rows
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "RDD" not in plan


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (1, ""),
        (1, "long " * 500_000),
        (None, None),
        *((None, f"text {i}") for i in range(40)),
    ]
    result = assign_shards(
        with_extra_columns(make_documents(spark, rows), "shard", "slot"), range(4), 101
    ).collect()
    assert len(result) == len(rows) and {row.slot for row in result} == {"mine"}
    assert len({row.shard for row in result if row.doc_id}) == 1
    assert {row.shard for row in result if not row.doc_id} == {0, 1, 2, 3}
    assert assign_shards(documents(spark, [])).collect() == []
