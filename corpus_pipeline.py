"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory, and processes
the full output of the previous stage. Its result is materialized as Parquet, so losing an executor
only requires recomputing the current stage. After the write, the stage's intermediate tables and
the previous stage's output are deleted, which limits disk usage to one stage's data.

All stages but the last return the five columns of ``documents`` and ignore any others. They do not
truncate long texts, and empty input yields empty output. Null ids, languages and sources pass
through.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from staffledger.llm.decontamination import drop_contaminated
from staffledger.llm.execution import materialize
from staffledger.llm.language_id import drop_rejected, train_language_model
from staffledger.llm.line_dedup import drop_duplicate_lines
from staffledger.llm.near_dedup import drop_near_duplicates
from staffledger.llm.pieces import encode_pieces, load_piece_model
from staffledger.llm.queries import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from staffledger.session import apply_defaults, build_session, release, stash_lifetime

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Executors retain the memory of the largest Arrow batch across stages, in the JVM and in every
# Python worker. Stages that use Python apply this limit unless the session already sets one.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop those matching no language.

    Also drops texts that are null, empty or have no letters. Duplicate rows get the same result.
    """
    apply_defaults(spark, _SMALL_BATCH_CONF)
    return drop_rejected(docs.select(DOCUMENT_COLUMNS), train_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left blank.

    Recomputes ``n_chars``. Duplicate rows and texts that were already null or empty are kept.
    """
    deduped_df = drop_duplicate_lines(docs.select(DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null and empty texts never match and are kept. Duplicate rows are reduced to one copy.
    """
    apply_defaults(spark, _SMALL_BATCH_CONF)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the input directory's ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into its best segmentations, verified by decoding. Null yields no tokens."""
    apply_defaults(spark, _SMALL_BATCH_CONF)
    return encode_pieces(docs, load_piece_model(get_tokenizer_path(PIECE_MODEL_FILE)))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in an input directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with stash_lifetime() as retain:
            materialized_df = retain(materialize(stage(spark, docs, sf_dir)))
        release(docs)
        docs = materialized_df
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
