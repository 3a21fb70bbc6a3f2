"""Test that shards contain each row exactly once, are balanced and preserve the source mixture."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import upper

from staffledger.llm import queries
from staffledger.llm.sharding import assign_shards, compute_shard_mixtures, write_shards
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, make_dataframe, collect_rows

SOURCE_SIZES = {"web": 700, "books": 220, None: 64, "code": 17, "rare": 2}
MIXED_SOURCE_ROWS = [
    (doc_id, f"text {doc_id % 300}", source)
    for doc_id, source in enumerate(
        name for name, size in SOURCE_SIZES.items() for _ in range(size)
    )
]
EDGE_CASE_ROWS = [
    *[(1, None, "web"), (2, "", "web"), (None, None, None), (None, "no id", "web")],
    *[
        (3, generate_text(200_000, "long"), "books"),
        (3, "same id", "books"),
        (3, "same id", "web"),
    ],
    *[(4, "répété", "web")] * 40,
]


def make_corpus_df(spark, rows, num_partitions=3):
    schema = "doc_id bigint, text string, source string"
    return with_conflicting_columns(
        make_dataframe(spark, schema, rows).repartition(num_partitions)
    )


def spark_hash(*values):
    """Reproduce Spark's ``xxhash64`` for strings, nulls and ``(integer, byte width)`` pairs."""
    digest = 42
    for value in (value for value in values if value is not None):
        is_string = isinstance(value, str)
        data = (
            value.encode()
            if is_string
            else value[0].to_bytes(value[1], "little", signed=True)
        )
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest - (digest >> 63 << 64)


def reference_shuffle_order(rows, seed):
    fractional_ranks = {}
    for source in {source for *_, source in rows}:
        source_rows = [row for row in rows if row[2] == source]
        source_rows.sort(
            key=lambda r: spark_hash(
                (seed, 4), (r[0], 8), (spark_hash(r[1]), 8), (1, 8)
            )
        )
        offset = (spark_hash((seed, 4), source) % 2**64 >> 11) / 2**53
        fractional_ranks |= {
            row: (rank + offset) / len(source_rows)
            for rank, row in enumerate(source_rows)
        }
    return sorted(rows, key=fractional_ranks.get)


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(("seed", "partitions"), [(0, 1), (7, 5)])
def test_row_order_matches_reference_sort_by_fractional_rank(
    spark, heavy_keys, seed, partitions
):
    sharded_df = assign_shards(
        make_corpus_df(spark, MIXED_SOURCE_ROWS, partitions), seed=seed
    )
    assert_balanced_and_contiguous(sharded_df, 16)
    ordered_rows = collect_rows(
        sharded_df.orderBy("shard", "slot"), "doc_id", "text", "source"
    )
    assert ordered_rows == reference_shuffle_order(MIXED_SOURCE_ROWS, seed)
    mixtures = collect_rows(compute_shard_mixtures(sharded_df), "n_rows", "n_expected")
    assert sum(n_rows for n_rows, _ in mixtures) == len(MIXED_SOURCE_ROWS)
    assert all(abs(n_rows - n_expected) < 2 for n_rows, n_expected in mixtures)


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [
        (doc_id, "text", "web" if doc_id % 2 else f"site {doc_id}")
        for doc_id in range(2000)
    ]
    sharded_df = assign_shards(make_corpus_df(spark, rows), 4, source=upper("source"))
    web_counts = Counter(collect_rows(sharded_df.filter("source = 'WEB'"), "shard"))
    assert all(220 < count < 280 for count in web_counts.values())


@pytest.mark.parametrize(
    ("rows", "shards"), [(EDGE_CASE_ROWS, 4), (EDGE_CASE_ROWS[:3], 16), ([], 16)]
)
def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path, rows, shards):
    written_df = write_shards(
        assign_shards(make_corpus_df(spark, rows), shards), str(tmp_path / "shards")
    )
    assert to_multiset(
        collect_rows(written_df, "doc_id", "text", "source")
    ) == to_multiset(rows)
    assert_balanced_and_contiguous(written_df, shards)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus_df(spark, MIXED_SOURCE_ROWS), 3),
        str(tmp_path / "shards"),
        file_bytes=700,
    )
    for shard, size in enumerate([335, 334, 334]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) == 4 and slots == list(range(size))


def test_standard_query_returns_metadata_for_every_document(spark, medium_dir):
    result_df = queries.stratified_shards(spark, medium_dir)
    assert_balanced_and_contiguous(result_df, 16)
    docs = collect_rows(
        queries.read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    assert to_multiset(
        collect_rows(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == to_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    )
