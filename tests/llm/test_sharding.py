"""Tests for byte-balanced sharding, using a sequential running sum as the reference."""

import re
import zlib
from collections import Counter

import pytest

from quayside.llm import queries, sql
from quayside.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    with_edge_case_ids,
)
from tests.support.compare import assert_tables_equal, physical_plan, run_sql, values

ROWS = with_edge_case_ids(
    [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed % 50) for seed in range(300)),
        random_text(0, 20_000),
    ]
)


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


@pytest.mark.parametrize("shards", [1, 5, 1_000])
def test_shard_assignment_matches_running_sum(spark, shards):
    total_bytes = sum(size(text) for _, text in ROWS)
    offset = 0
    row_counts = Counter()
    expected = []
    for doc_id, text in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], size(row[1]))
    ):
        shard = (2 * offset + size(text)) * shards // (2 * total_bytes)
        expected.append((shard, row_counts[shard], doc_id, text))
        offset += size(text)
        row_counts[shard] += 1
    sharded_df = assign_shards(
        documents(spark, ROWS).selectExpr("*", "'old' AS shard"), shards
    )
    assert values(sharded_df, "shard", "slot", "doc_id", "text") == expected
    assert_extra_columns_preserved(sharded_df)


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    write_shards(
        documents(spark, [(doc_id, "the same") for doc_id in range(40)]),
        str(tmp_path / "shards"),
        4,
    )
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert values(shard_df, "slot", "doc_id") == list(enumerate(range(20, 30)))


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, [])).isEmpty()


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    sharded_df = queries.document_shards(spark, sample_dir)
    assert_tables_equal(
        sharded_df.select("doc_id", "size", "shard", "slot"),
        run_sql(sql.BYTE_BALANCED_SHARDS, sample_dir),
    )
    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert values(sharded_df, "doc_id", "text_crc32") == [
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in rows
    ]
    assert not re.search("Python|Arrow", physical_plan(sharded_df))
