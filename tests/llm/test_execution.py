"""Test the shared utilities: tile assignment, bounded sampling and the CLI."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from staffledger.llm.__main__ import main
from staffledger.llm.execution import bounded_sample
from staffledger.llm.groups import TILE_COLUMNS, assign_tiles
from tests.support import collect_rows


def test_tiles_are_bounded_and_cover_each_pair_with_a_leader_once(spark):
    members_df = spark.range(300).withColumn("team", lit("hot"))
    tiled_df = assign_tiles(members_df, "team", "id", col("id") < 60, load=lit(1 / 20))
    tiles = defaultdict(list)
    for left, right, block, member_id in collect_rows(
        tiled_df, *TILE_COLUMNS, "block", "id"
    ):
        tiles[left, right].append((member_id, block))
    pair_counts = Counter(
        (id_a, id_b)
        for (left, right), tile in tiles.items()
        for (id_a, block_a), (id_b, block_b) in combinations(sorted(tile), 2)
        if {block_a, block_b} == {left, right}
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(300), 2) if pair[0] < 60
    )
    assert max(map(len, tiles.values())) < 70


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_rows(
            bounded_sample(
                spark.range(0, 10_000, numPartitions=n_partitions), col("id"), 50
            )
        )
        for n_partitions in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


def test_cli_writes_all_result_rows(spark, small_dir, tmp_path):
    main(["token_counts", "--data", small_dir, "--output", str(tmp_path / "counts")])
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == docs_df.count()


def test_cli_requires_secret_for_pii_surrogates(spark, small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["pii_surrogates", "--data", small_dir])
    assert "surrogateSecret" in capsys.readouterr().err
