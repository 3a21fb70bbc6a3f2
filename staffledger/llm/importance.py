"""Select documents similar to a target dataset by importance resampling (Xie et al., 2023).

1. Each text is read once to build a histogram of its hashed n-grams.
2. The histograms are summed separately for the corpus and the target. Each bucket gets the log
   ratio of its smoothed target and corpus frequencies, in thousandths of a nat.
3. A document's weight is the sum of its features' log ratios. Adding Gumbel noise and taking the
   top scores samples without replacement, in proportion to the exponential of the weight.

No text is shuffled. Only the two aggregate histograms, with one count per bucket, are collected to
the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    inline,
    lit,
    log,
    sha2,
    substring,
    when,
)

from staffledger.llm.arrays import to_list_array, list_sums, lengths_to_offsets
from staffledger.llm.execution import (
    ROW_KEY,
    filter_by_row_key,
    select_keyed_texts,
    map_batches,
    map_slices,
    materialize,
    repartition_small_input,
)
from staffledger.llm.hashed_ngrams import HashedNgrams
from staffledger.operators.ordering import with_consecutive_ids
from staffledger.session import stash_lifetime

PERCENT = 10
MIN_WORDS = 20
SEED = 2024
UNIGRAMS = HashedNgrams()

# Log ratios and noise are integer thousandths of a nat, so sums don't depend on summation order.
_UNITS_PER_NAT = 1000


def compute_importance_scores(
    docs: DataFrame,
    target: DataFrame,
    percent: float = PERCENT,
    min_words: int = MIN_WORDS,
    features: HashedNgrams = UNIGRAMS,
    seed: int = SEED,
) -> DataFrame:
    """Score documents by similarity to the ``text`` of ``target`` and sample a percentage of them.

    Returns the row key, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for each
    row. Of the rows with at least ``min_words`` words, ``percent`` per cent (rounded down) are
    sampled and ranked from 1 by descending score, with ties broken by ascending ID. All other rows
    have a null rank.

    Null and empty texts in either input have no features and a weight of 0, and long texts are not
    truncated. The noise depends only on ``seed`` and the ID. A null ID gets the same noise as an
    empty one and sorts last in ties. Duplicate rows are counted and ranked individually. An empty
    target is treated as a uniform distribution, empty ``docs`` produces empty output, and extra
    columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie in [0, 100]")
    if not 1 <= features.shortest <= features.longest or features.buckets < 1:
        raise ValueError("features need at least one word and one bucket")
    with stash_lifetime() as retain:
        histograms = materialize(
            _build_histograms(
                repartition_small_input(select_keyed_texts(docs)), features
            )
        )
        target_texts = select_keyed_texts(
            target.select(lit(None).alias("doc_id"), "text")
        )
        log_ratios = compute_bucket_log_ratios(
            _sum_bucket_counts(
                _build_histograms(target_texts, features), features.buckets
            ),
            _sum_bucket_counts(histograms, features.buckets),
        )
        score = col("weight") + _gumbel_noise(seed)
        scored = retain(
            materialize(
                _compute_weights(histograms, log_ratios).withColumn("score", score)
            )
        )
    return _add_ranks(scored, col("n_words") >= min_words, Fraction(str(percent)) / 100)


def resample_by_importance(
    docs: DataFrame, target: DataFrame, **options: object
) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`compute_importance_scores`.

    Duplicate rows are kept or dropped together.
    """
    scores = compute_importance_scores(docs, target, **options)
    return filter_by_row_key(docs, scores.filter(col("rank").isNotNull()), "left_semi")


def compute_bucket_log_ratios(
    target_counts: list[int], corpus_counts: list[int]
) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus frequency, with add-one smoothing."""
    target_total, corpus_total = (
        sum(counts) + len(counts) for counts in (target_counts, corpus_counts)
    )
    ratios = (
        float(target_count + 1)
        * corpus_total
        / (float(corpus_count + 1) * target_total)
        for target_count, corpus_count in zip(target_counts, corpus_counts)
    )
    return np.array([math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios])


def _build_histograms(texts: DataFrame, features: HashedNgrams) -> DataFrame:
    def count_ngrams(batch: pa.RecordBatch) -> list:
        n_words, buckets, counts, offsets = features.count(batch["text"])
        list_arrays = (
            to_list_array(values.astype(np.int32), offsets)
            for values in (buckets, counts)
        )
        return [*batch.select(ROW_KEY).columns, n_words, *list_arrays]

    schema = "doc_id long, text_key long, n_words long, buckets array<int>, counts array<int>"
    return map_slices(texts, "text", count_ngrams, schema)


def _sum_bucket_counts(histograms: DataFrame, n_buckets: int) -> list[int]:
    exploded = histograms.select(inline(arrays_zip("buckets", "counts")))
    totals = dict(exploded.groupBy("buckets").agg(F.sum("counts")).collect())
    return [totals.get(bucket, 0) for bucket in range(n_buckets)]


def _compute_weights(histograms: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def compute_batch_weights(batch: pa.RecordBatch) -> list:
        offsets = lengths_to_offsets(batch["buckets"].value_lengths().to_numpy())
        buckets, counts = (
            batch[name].flatten().to_numpy() for name in ("buckets", "counts")
        )
        sums = (
            list_sums(values, offsets)
            for values in (counts, log_ratios[buckets] * counts)
        )
        return [*batch.select([*ROW_KEY, "n_words"]).columns, *sums]

    schema = "doc_id long, text_key long, n_words long, n_features long, weight long"
    return map_batches(histograms, compute_batch_weights, schema)


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-_UNITS_PER_NAT * log(-log(uniform)))


def _add_ranks(scored: DataFrame, is_eligible: Column, fraction: Fraction) -> DataFrame:
    """Rank eligible rows with a range sort, leaving ``rank`` null outside the top ``fraction``."""
    sort_order = [desc("score"), asc_nulls_last("doc_id"), "text_key"]
    ranked = with_consecutive_ids(scored.filter(is_eligible), "rank", sort_order)
    sample_size = math.floor(fraction * ranked.count())
    rank = col("rank")
    return ranked.withColumn("rank", when(rank <= sample_size, rank)).unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    )
