"""Helpers for building and checking small synthetic test corpora."""

import random
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql.functions import lit

from staffledger.llm import execution
from staffledger.session import stash
from tests.support import to_multiset, make_dataframe, collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    text_key line lines words tokens kinds key kind value count digest bucket block component parent
    node first surplus others repeats score ids pattern mentions calibrates copies cells is_main
    kept rank weight buckets counts n_words code error position part shard slot number size copy
""".split()


def words(count, seed):
    """Return ``count`` random lowercase words. Duplicates are possible but unlikely."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def generate_text(count, seed):
    return " ".join(words(count, seed))


def replace_words(text, *positions):
    """Return ``text`` with the words at the given positions replaced by random words."""
    tokens = text.split(" ")
    for position, word in zip(
        positions, words(len(positions), f"{positions} {tokens[0]}")
    ):
        tokens[position] = word
    return " ".join(tokens)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def documents(spark, rows):
    """Build a 3-partition DataFrame with conflicting columns from (id, text) pairs or a dict."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", pairs).repartition(3)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component using plain Python label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@contextmanager
def stashed_plans():
    """Capture the physical plan of every DataFrame materialized to the shared directory."""
    plans = []

    def record_plan_and_stash(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stash(df, *args, **kwargs)

    with patch.object(execution, "stash", record_plan_and_stash):
        yield plans


def assert_matches_corpus_sql(result_df, data_dir, tables, query):
    with duckdb.connect() as connection:
        for table in tables.split():
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert to_multiset(collect_rows(result_df)) == to_multiset(expected.fetchall())
