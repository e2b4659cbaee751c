import datetime
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

from loanloom.llm import queries
from loanloom.llm.sharding import build_shard_manifest, write_shards
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    check_and_drop_extra_columns,
)


def group_by_shard(manifest: list) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(manifest, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def expected_sizes_and_checksums(rows: list[tuple]) -> list[tuple]:
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in rows]
    return [
        (doc_id, len(content) + 16, zlib.crc32(content))
        for doc_id, content in encoded_rows
    ]


def test_document_shards_produces_forty_balanced_shards(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    manifest = queries.document_shards(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in manifest],
        expected_sizes_and_checksums(
            read_table_rows(data_dir, "documents", "doc_id", "text")
        ),
    )
    shard_sizes = [
        sum(row.size for row in rows) for rows in group_by_shard(manifest).values()
    ]
    assert {row.shard for row in manifest} == set(range(40))
    assert max(abs(size - sum(shard_sizes) / 40) for size in shard_sizes) <= max(
        row.size for row in manifest
    )


def test_partitions_grid_into_quadrants(spark):
    start_date = datetime.date(2026, 1, 1)
    rows = [
        (8 * x + y, f"{x}-{y}.", x, start_date + datetime.timedelta(y))
        for x in range(8)
        for y in range(8)
    ]
    docs_df = documents(spark, rows, "doc_id bigint, text string, x int, day date")
    manifest = build_shard_manifest(
        docs_df, ["x", "day"], target_bytes=16 * 20
    ).collect()
    assert {row.doc_id: row.shard for row in manifest} == {
        n: n // 32 * 2 + n % 8 // 4 for n in range(64)
    }


def test_balances_skewed_sites_and_texts_and_colocates_small_groups(spark):
    rows = [
        (n, "same" if n % 3 == 0 else f"{n // 3:04}", "hot" if n % 2 else f"s{n % 7}")
        for n in range(3000)
    ]
    manifest_df = build_shard_manifest(
        documents(spark, rows, "doc_id bigint, text string, site string"),
        ["site"],
        shards=5,
    )
    shards = group_by_shard(manifest_df.collect())
    assert all(abs(len(rows) - 600) <= 2 for rows in shards.values())
    shard_by_doc = {row.doc_id: shard for shard, rows in shards.items() for row in rows}
    assert all(shard_by_doc[n] == shard_by_doc[n + 1] for n in range(1, 3000, 3))


def test_edge_cases_round_trip_through_shard_files(spark, tmp_path):
    quality_scores = [None, float("nan"), float("inf"), -1.7e308, 1.7e308, 1.7e308, 0.0]
    rows = [
        (*row, quality_scores[i % 7], None)
        for i, row in enumerate(make_edge_case_rows())
    ]
    docs_df = documents(
        spark, rows, "doc_id bigint, text string, quality double, site string"
    )
    manifest_df = build_shard_manifest(docs_df, ["quality", "site", "a.b"], shards=3)
    assert_same_rows(
        manifest_df.select("doc_id", "size", "text_crc32"),
        expected_sizes_and_checksums(rows),
    )

    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    assert_same_rows(
        check_and_drop_extra_columns(
            spark.read.parquet(str(tmp_path / "shards")).select("doc.*")
        ),
        rows,
    )
    for shard, manifest_rows in group_by_shard(manifest_df.collect()).items():
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert [doc["doc_id"] for doc in pq.read_table(file)["doc"].to_pylist()] == [
            row.doc_id for row in manifest_rows
        ]


def test_empty_input_returns_no_rows(spark):
    assert (
        build_shard_manifest(documents(spark, []), ["doc_id"], shards=40).count() == 0
    )
