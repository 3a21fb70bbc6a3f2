"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from staffledger.llm import queries
from staffledger.llm.execution import materialize
from staffledger.session import get_shared_dir
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_language_id import generate_language_text
from tests.support import to_multiset, make_dataframe, collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# All texts are generated in a synthetic test language.
NOTICE, QUESTION, STORY = (
    generate_language_text("kana", length, length) for length in (12, 20, 200)
)
CLEAN_DOCS = [
    (doc_id, generate_language_text("kana", 40, doc_id)) for doc_id in range(1000, 1100)
]
RETAINED_DOCS = [
    *CLEAN_DOCS,
    *[
        (1, f"{NOTICE}\n{STORY}"),
        (None, generate_language_text("kana", 30, 2)),
        (9, generate_language_text("kana", 50_000, 3)),
    ],
]
# Documents that each stage is expected to drop.
DROPPED_DOCS_BY_STAGE = {
    "language_id": [
        (2, None),
        (3, ""),
        (4, "Ez a mondat egészen más nyelven íródott, úgy bizony."),
    ],
    "line_dedup": [(5, f"{STORY.upper()}\n{NOTICE}")],
    "minhash_near_dedup": [
        (6, f"{NOTICE} {STORY[:400]}\n{STORY[400:]}"),
        CLEAN_DOCS[0],
    ],
    "decontamination": [(7, f"{generate_language_text('kana', 30, 4)} {QUESTION}")],
}
TRIMMED_DOC = (8, generate_language_text("kana", 30, 5))


def write_input_dir(spark, data_dir, docs):
    rows = [
        (doc_id, text, "kana" if (doc_id or 0) >= 1000 else None)
        for doc_id, text in docs
    ]
    with_conflicting_columns(make_dataframe(spark, SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = make_dataframe(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    pending_drops = [row for rows in DROPPED_DOCS_BY_STAGE.values() for row in rows]
    doc_with_notice = (TRIMMED_DOC[0], f"{TRIMMED_DOC[1]}\n{NOTICE}")
    data_dir = write_input_dir(
        spark, tmp_path, [*RETAINED_DOCS, doc_with_notice, *pending_drops]
    )
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), data_dir))
        pending_drops = pending_drops[len(DROPPED_DOCS_BY_STAGE[name]) :]
        assert docs_df.dtypes == make_dataframe(spark, SCHEMA, []).dtypes
        expected = [
            (doc_id,) for doc_id, _ in [*RETAINED_DOCS, TRIMMED_DOC, *pending_drops]
        ]
        assert to_multiset(collect_rows(docs_df, "doc_id")) == to_multiset(
            expected
        ), name
    assert docs_df.filter(~col("n_chars").eqNullSafe(F.length("text"))).isEmpty()

    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    encoded = collect_rows(
        encode(spark, with_conflicting_columns(docs_df), data_dir), "doc_id", "ids"
    )
    assert to_multiset(
        (doc_id, processor.decode(ids)) for doc_id, ids in encoded
    ) == to_multiset([*RETAINED_DOCS, TRIMMED_DOC])


def test_removes_near_duplicate_with_scattered_edits_in_long_lines(spark, tmp_path):
    lines = [
        generate_language_text("kana", length, f"long {length}").split()
        for length in range(100, 201, 10)
    ]
    edited_lines = [
        [f"{word}kami" if i % 40 == 10 else word for i, word in enumerate(line)]
        for line in lines
    ]
    original, near_duplicate = (
        "\n".join(map(" ".join, doc_lines)) for doc_lines in (lines, edited_lines)
    )
    data_dir = write_input_dir(
        spark, tmp_path, [*CLEAN_DOCS, (1, original), (2, near_duplicate)]
    )
    shared_path = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(shared_path.rglob("stash-*"))
    retained_ids = collect_rows(corpus_pipeline.run(spark, data_dir), "doc_id")
    assert to_multiset(retained_ids) == to_multiset(
        (doc_id,) for doc_id, _ in [*CLEAN_DOCS, (1, original)]
    )
    # Intermediate outputs are cleaned up, leaving only the final result and the untouched input.
    assert len(set(shared_path.rglob("stash-*")) - existing_paths) == 1
    assert (
        queries.read_corpus_table(spark, data_dir, "documents").count()
        == len(CLEAN_DOCS) + 2
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("language_id", [None, 3, 3]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("minhash_near_dedup", [None, 1, 2, 3]),
        ("decontamination", [None, 1, 2, 3, 3]),
        ("sentencepiece", [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, staying):
    rows = [(1, None), (2, ""), (None, NOTICE), *[(3, STORY, "kana", "web", 5)] * 2]
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_conflicting_columns(make_dataframe(spark, SCHEMA, rows))
    result_df = stage(spark, docs_df, write_input_dir(spark, tmp_path, []))
    assert to_multiset(collect_rows(result_df, "doc_id")) == to_multiset(
        (doc_id,) for doc_id in staying
    )


def test_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, []))
    assert result_df.isEmpty() and "ids" in result_df.columns
