"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest per-character cross-entropy. It is
rejected if that cross-entropy is far above the baseline measured on the language's held-out texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    left,
    lit,
    log2,
    percentile_approx,
    pmod,
    right,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from staffledger.llm.execution import (
    select_keyed_texts,
    map_slices,
    materialize,
    slice_batches,
    repartition_small_input,
)
from staffledger.llm.kneser_ney import (
    CharacterModel,
    build_character_model,
    compute_probabilities,
    extract_ngrams,
)
from staffledger.operators.skew import join_summary
from staffledger.session import stash_lifetime

UNDETERMINED = "und"
ORDER = 4
MAX_CHARACTERS = 20_000_000
MAX_LANGUAGES = 1000
FALSE_REJECTION_RATE = 0.001

_CALIBRATION_FOLDS = 10
# Below roughly this many characters, sampling noise dominates the variance in cross-entropy.
_SHORT_TEXT_LENGTH = 200
# Minimum tolerance in bits per character, even if the calibration texts have very low variance.
_MIN_TOLERANCE = 1.0
# Characters are not independent, so each is weighted as this fraction of an observation.
_EVIDENCE_PER_CHARACTER = 0.5
# Texts are sampled in log-scale hash buckets. Adding this many buckets doubles the sample size.
_BUCKETS_PER_DOUBLING = 4
_MAX_COUNTS_PER_TASK = 500_000


class LanguageModel(NamedTuple):
    """Per-language character models, baseline cross-entropies and rejection tolerances."""

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual_entropies: np.ndarray
    tolerances: np.ndarray

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and each text's character count."""
        ngrams = extract_ngrams(texts, self.order)
        lengths = np.diff(ngrams.offsets)
        nonempty_idx = np.flatnonzero(lengths)
        entropies = np.zeros((len(texts), len(self.models)))
        for lang_idx, likelihoods in enumerate(
            compute_probabilities(self.models, ngrams.distinct)
        ):
            bits = np.add.reduceat(
                (-np.log2(likelihoods))[ngrams.codes], ngrams.offsets[nonempty_idx]
            )
            entropies[nonempty_idx, lang_idx] = bits / lengths[nonempty_idx]
        return entropies, lengths

    def predict(self, texts: pa.Array) -> list:
        """Return the ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` columns."""
        n_texts = len(texts)
        if not self.languages:
            return [
                [UNDETERMINED] * n_texts,
                np.zeros(n_texts),
                [None] * n_texts,
                np.ones(n_texts, bool),
            ]
        entropies, lengths = self.cross_entropies(texts)
        has_letter = lengths > 0
        lengths = np.maximum(lengths, 1)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        log_ratios = (
            (entropies - min_entropy[:, None])
            * lengths[:, None]
            * _EVIDENCE_PER_CHARACTER
        )
        posterior = 1 / np.exp2(-log_ratios).sum(axis=1)
        excess = (
            _excess_entropy(min_entropy, self.usual_entropies[best_idx], lengths)
            / self.tolerances[best_idx]
        )
        fit_score = np.exp2(-np.maximum(excess, 0) ** 2)
        return [
            np.where(
                has_letter, np.array(self.languages, object)[best_idx], UNDETERMINED
            ),
            np.where(has_letter, posterior * fit_score, 0.0),
            pa.array(min_entropy, mask=~has_letter),
            ~has_letter | (excess > 1),
        ]


def train_language_model(
    docs: DataFrame,
    order: int = ORDER,
    max_characters: int = MAX_CHARACTERS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModel:
    """Train a model on the full ``text`` of rows labelled with a ``lang``.

    One in ten texts is held out by hash to calibrate the rejection threshold, so that at most
    ``false_rejection_rate`` of them are rejected; a language without held-out texts rejects none.
    Each language is trained on a random sample of its remaining texts, capped at an equal share of
    ``max_characters``. Texts are sampled whole, and at least one is always included. The cap bounds
    the size of the model sent to every task. N-grams in the sample are not pruned.

    Rows without a language or without letters are ignored, and duplicate rows count each time. If
    there is no usable training data, the model contains no languages.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    text = col("text").cast("string")
    is_held_out = (pmod(xxhash64(text), lit(_CALIBRATION_FOLDS)) == 0).alias(
        "calibrates"
    )
    labelled = repartition_small_input(
        docs.select(col("lang").cast("string"), is_held_out, text).dropna()
    )
    with stash_lifetime():
        sample = _sample_training_texts(
            labelled.filter(col("text").rlike(r"\p{L}")), max_characters
        )
        models = _fit_character_models(_compute_adjusted_counts(sample, order), order)
        model = LanguageModel(
            order, list(models), list(models.values()), np.empty(0), np.empty(0)
        )
        return _calibrate(model, labelled.filter("calibrates"), false_rejection_rate)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each row.

    Predictions use only the text, which is never truncated. Rejected texts still report the closest
    language, and ties go to the first in sort order. The score, from 0 to 1, is the language's
    posterior probability times a goodness-of-fit factor that is 0.5 at the rejection threshold.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are all
    texts if the model has no languages. Rows are scored independently, so ids may be null or
    duplicated. Empty input produces empty output, and other columns are ignored.
    """
    return map_slices(
        repartition_small_input(select_keyed_texts(docs).drop("text_key")),
        "text",
        lambda batch: [batch["doc_id"], *model.predict(batch["text"])],
        "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean",
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`identify_languages` rejects."""

    def keep_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.filter(~model.predict(batch["text"])[-1])

    return repartition_small_input(docs).mapInArrow(keep_accepted, docs.schema)


def _excess_entropy(
    entropy: np.ndarray | Column,
    baseline: np.ndarray | Column,
    length: np.ndarray | Column,
) -> np.ndarray | Column:
    """Return the cross-entropy in excess of the baseline, scaled down for short texts."""
    return (entropy - baseline) / (1 + _SHORT_TEXT_LENGTH / length) ** 0.5


def _sample_training_texts(labelled: DataFrame, max_characters: int) -> DataFrame:
    """Sample hash buckets up to each language's character budget, always including the first.

    A language that has only calibration texts is trained on those instead.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 11) + 1
    bucketed = labelled.withColumn(
        "lot", floor(log2(text_hash) * _BUCKETS_PER_DOUBLING)
    )
    keys = ["lang", "calibrates", "lot"]
    bucket_sizes = materialize(
        bucketed.groupBy(keys).agg(F.sum(F.length("text")).alias("characters"))
    )
    n_languages = bucket_sizes.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    lang_window = Window.partitionBy("lang").orderBy("calibrates", "lot")
    within_budget = F.sum("characters").over(lang_window) <= max_characters // max(
        n_languages, 1
    )
    is_sampled = (row_number().over(lang_window) == 1) | (
        within_budget & (col("calibrates") == first("calibrates").over(lang_window))
    )
    sampled_buckets = bucket_sizes.withColumn("is_taken", is_sampled).filter("is_taken")
    # Safe to broadcast: each language has at most a few hundred buckets.
    return join_summary(bucketed, broadcast(sampled_buckets), keys, "left_semi").select(
        "lang", "text"
    )


def _compute_adjusted_counts(labelled: DataFrame, order: int) -> DataFrame:
    """Compute per-language raw counts for the highest order and continuation counts for the rest.

    ``total`` is the sum of the counts of all n-grams with the same context.
    """
    keys = ["lang", "gram"]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, "text"):
            merged = pa.concat_tables([*buffer, *_count_slice_ngrams(batch, order)])
            aggregated = merged.group_by(keys, use_threads=False).aggregate(
                [("count", "sum")]
            )
            buffer = [aggregated.rename_columns({"count_sum": "count"})]
            if len(aggregated) > _MAX_COUNTS_PER_TASK:
                yield from buffer.pop().to_batches()
        for counts in buffer:
            yield from counts.to_batches()

    schema = "lang string, gram string, count long"
    raw_counts = materialize(
        labelled.mapInArrow(count_ngrams, schema)
        .groupBy(keys)
        .agg(F.sum("count").alias("count"))
    )
    suffixes = array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    continuation_counts = (
        raw_counts.select("lang", explode(suffixes).alias("gram"))
        .distinct()
        .groupBy("lang", substring("gram", 2, order).alias("gram"))
        .count()
    )
    # Each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy("lang", left("gram", F.length("gram") - 1))
    counts = raw_counts.unionByName(continuation_counts)
    return materialize(counts.withColumn("total", F.sum("count").over(context_window)))


def _count_slice_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[pa.Table]:
    """Count the n-grams in a batch slice, yielding one table per language."""
    for lang in pc.unique(batch["lang"]):
        ngrams = extract_ngrams(
            batch["text"].filter(pc.equal(batch["lang"], lang)), order
        )
        yield pa.table(
            {
                "lang": pa.repeat(lang, len(ngrams.distinct)),
                "gram": pa.array(
                    ngrams.distinct.view(f"U{order}").ravel(), pa.string()
                ),
                "count": np.bincount(ngrams.codes),
            }
        )


def _fit_character_models(counts: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Discount the counts and collect them to the driver as one model per language.

    The discount is Ney's estimate from the n-grams seen once and twice, smoothed towards 0.75 when
    there are few of them.
    """
    n1, n2 = (count_if(col("count") == frequency) for frequency in (1, 2))
    discount = least(greatest((n1 + 3) / (n1 + 2 * n2 + 4), lit(0.1)), lit(0.9))
    counts = counts.withColumn("length", F.length("gram"))
    discounts = counts.groupBy("lang", "length").agg(discount.alias("discount"))
    probability = ((col("count") - col("discount")) / col("total")).alias("probability")
    # Safe to broadcast: there is one discount per language and n-gram length.
    discounted = join_summary(counts, broadcast(discounts), ["lang", "length"])
    ngrams = discounted.select("lang", "gram", probability).toArrow()
    models = {}
    for lang in sorted(pc.unique(ngrams["lang"]).to_pylist()):
        lang_ngrams = ngrams.filter(pc.equal(ngrams["lang"], lang))
        models[lang] = build_character_model(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["probability"].to_numpy(), order
        )
    return models


def _calibrate(
    model: LanguageModel, held_out: DataFrame, rejection_rate: float
) -> LanguageModel:
    """Estimate each language's baseline cross-entropy and rejection tolerance on held-out texts."""

    def score_slice(batch: pa.RecordBatch) -> list:
        entropies, lengths = model.cross_entropies(batch["text"])
        nonempty_idx = np.flatnonzero(lengths)
        languages = pa.array(model.languages, pa.string())
        lang_idx = pc.index_in(batch["lang"].take(nonempty_idx), languages).to_numpy()
        return [lang_idx, entropies[nonempty_idx, lang_idx], lengths[nonempty_idx]]

    schema = "language int, entropy double, length long"
    scores = materialize(map_slices(held_out, "text", score_slice, schema))
    baselines = scores.groupBy("language").agg(
        F.round(avg("entropy"), 3).alias("usual")
    )
    excess = _excess_entropy(col("entropy"), col("usual"), col("length"))
    tolerance = percentile_approx(excess, 1 - rejection_rate, 100_000).alias(
        "tolerance"
    )
    thresholds = (
        join_summary(scores, baselines, ["language"])
        .groupBy("language", "usual")
        .agg(tolerance)
    )
    entropies = np.zeros(len(model.languages))
    tolerances = np.full(len(model.languages), math.inf)
    for row in thresholds.collect():
        entropies[row.language] = row.usual
        tolerances[row.language] = max(row.tolerance, _MIN_TOLERANCE)
    return model._replace(usual_entropies=entropies, tolerances=tolerances)
