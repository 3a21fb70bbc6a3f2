"""Standard queries that run the corpus operators over full tables in an input directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
)

from staffledger.errors import StaffLedgerError
from staffledger.llm.decontamination import flag_contamination
from staffledger.llm.embedding_dedup import embedding_duplicates
from staffledger.llm.execution import materialize
from staffledger.llm.html_extraction import (
    extract_main_text,
    label_pages,
    train_labeller,
)
from staffledger.llm.importance import compute_importance_scores
from staffledger.llm.language_id import identify_languages, train_language_model
from staffledger.llm.line_dedup import remove_duplicate_lines
from staffledger.llm.near_dedup import find_near_duplicates
from staffledger.llm.pieces import encode_pieces, load_piece_model
from staffledger.llm.pii import replace_pii
from staffledger.llm.sharding import assign_shards, write_shards
from staffledger.llm.substring_dedup import remove_repeated_passages
from staffledger.llm.token_counts import count_tokens
from staffledger.llm.vector_codes import encode_vectors, train_codebooks
from staffledger.operators.skew import join_summary
from staffledger.session import new_scratch_path, stash_lifetime

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512

# Spark config for the PII surrogate secret. The fallback trial key is public and therefore insecure.
SURROGATE_SECRET = "spark.staffledger.surrogateSecret"
_TRIAL_KEY = "trial key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings`` or ``benchmark`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(file_name: str) -> str:
    """Resolve ``file_name`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise StaffLedgerError(
            f"set TOKENIZER_DIR to the folder that holds {file_name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or fuzzy duplicates of an earlier line in the corpus."""
    return remove_duplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a labeller trained on labels derived from the crawl."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_labeller(label_pages(pages)))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_main_blocks"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(BYTE_BPE_FILE))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best subword segmentations and whether they round-trip to its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs, load_piece_model(get_tokenizer_path(PIECE_MODEL_FILE)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return replace_pii(docs, spark.conf.get(SURROGATE_SECRET, _TRIAL_KEY))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and remaining-text hash."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors, count their links and flag the one to keep per cluster."""
    return embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_held_out()))
    )
    held_out = _is_held_out().alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to the benchmark and rank the 10% that are sampled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = compute_importance_scores(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return scores.select("doc_id", "n_features", "weight", "score", "rank")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize valid vectors, returning codes, per-vector and per-label errors and codebook hash."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    codes = materialize(encode_vectors(vectors, codebooks, "label"))
    label_errors = materialize(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return join_summary(codes, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards to shared storage and read back each document's shard, slot, size and checksum.

    Shards are balanced by row count and fully reassigned when the shard count changes, so
    ``grown_shard`` is always null. Null text has the same size and checksum as an empty string.
    """
    with stash_lifetime():
        sharded_docs = assign_shards(read_corpus_table(spark, data_dir, "documents"))
        written_docs = write_shards(sharded_docs, new_scratch_path(spark, "shards"))
    text = coalesce("text", lit(""))
    return written_docs.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
