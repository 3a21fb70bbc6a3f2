"""Compress vectors to one byte per subvector with product quantisation (Jégou et al., 2011).

Components are scaled and floored to fixed-point integers, so sums are exact and results do not
depend on partitioning. Each vector is split into equal-length subvectors, and one codebook per
subvector position is trained with k-means over all vectors.

Subvectors are deduplicated into weighted rows and sorted once. In each iteration, every task
traverses tries built from its partition and emits a partial sum and count per centroid, which Spark
aggregates. Only the codebooks are collected to the driver, and encoding needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    conv,
    count,
    desc,
    flatten,
    from_json,
    greatest,
    lit,
    size,
    substr,
    transform,
)

from staffledger.errors import StaffLedgerError
from staffledger.llm.arrays import to_list_array
from staffledger.llm.execution import map_batches, materialize
from staffledger.llm.part_trie import PartTrie
from staffledger.session import stash_lifetime

NUM_SUBVECTORS = 8
NUM_CENTROIDS = 16
NUM_ITERATIONS = 6
FIXED_POINT_SCALE = 4096

_MAX_CENTROIDS = 256
_INT64_MAX = (1 << 63) - 1


class Codebooks(NamedTuple):
    """Integer centroids of shape (position, centroid, component), in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Hash all components in order, to identify which codebooks produced a set of codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()


def train_codebooks(
    vectors: DataFrame,
    num_subvectors: int = NUM_SUBVECTORS,
    num_centroids: int = NUM_CENTROIDS,
    rounds: int = NUM_ITERATIONS,
    scale: int = FIXED_POINT_SCALE,
) -> Codebooks:
    """Train one codebook per subvector position from ``vec_id`` and ``embedding``.

    Centroids are initialised from the ``num_centroids`` vectors with the lowest ids, or from all
    vectors if there are fewer. Null ids sort last, and duplicate ids are ordered by embedding. Each
    iteration sets a centroid to the floored mean of the subvectors nearest to it. Ties go to the
    lower index, and centroids of empty clusters are unchanged. Duplicate rows each count.

    Null vectors and vectors with a null or non-finite component are dropped. Only vectors of the
    most common length divisible by ``num_subvectors`` are used, with ties going to the shortest.
    If no vectors remain, the codebooks are empty. Components too large for exact 64-bit sums raise
    an error.
    """
    if (
        num_subvectors < 1
        or scale < 1
        or rounds < 0
        or not 1 <= num_centroids <= _MAX_CENTROIDS
    ):
        raise ValueError(
            f"parts and scale must be positive, and entries from 1 to {_MAX_CENTROIDS}"
        )
    valid_df = _filter_finite_vectors(vectors)
    dimensions = _infer_dimensions(valid_df, num_subvectors, scale)
    if not dimensions:
        return Codebooks(np.zeros((num_subvectors, 0, 0), np.int64), scale)
    valid_df = valid_df.filter(size("embedding") == dimensions)
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(num_centroids)
        .toArrow()
    )
    centroids = _split_into_subvectors(
        seeds["embedding"].combine_chunks(), num_subvectors, scale
    )
    with stash_lifetime():
        subvector_counts = _count_distinct_subvectors(valid_df, num_subvectors, scale)
        for _ in range(rounds):
            prev_centroids, centroids = centroids, _update_centroids(
                subvector_counts, centroids
            )
            if np.array_equal(prev_centroids, centroids):
                break
    return Codebooks(centroids, scale)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, *passthrough_cols: str
) -> DataFrame:
    """Encode each vector, returning ``vec_id``, ``passthrough_cols``, ``code`` and ``error``.

    The code has one byte per subvector: the index of the nearest centroid, with ties going to the
    lowest. The error is the sum of squared distances to those centroids, in fixed-point units.

    Vectors are dropped if they are null, have a null or non-finite component, or do not match the
    codebooks' dimensions. Ids are only passed through and may be null or duplicated. Empty input
    gives empty output, and other columns are ignored.
    """
    centroids, scale = codebooks
    length = size("embedding")
    valid_df = _filter_finite_vectors(vectors, *passthrough_cols).filter(
        (length == codebooks.dimensions) & (length > 0)
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        subvectors = _split_into_subvectors(batch["embedding"], len(centroids), scale)
        _check_overflow(
            max(int(np.abs(array).max()) for array in (subvectors, centroids)),
            codebooks.dimensions,
            1,
        )
        codes = np.empty((len(batch), len(centroids)), np.uint8)
        errors = np.zeros(len(batch), np.int64)
        for position, (points, codebook) in enumerate(zip(subvectors, centroids)):
            trie = PartTrie(points)
            nearest = trie.assign(codebook)
            codes[:, position] = nearest.entry[trie.leaf_of_row]
            errors += nearest.distance[trie.leaf_of_row]
        buffers = [None, pa.py_buffer(codes)]
        packed = pa.Array.from_buffers(pa.binary(len(centroids)), len(batch), buffers)
        return [
            *batch.drop_columns("embedding").columns,
            packed.cast(pa.binary()),
            errors,
        ]

    passthrough_ddl = valid_df.drop("embedding").schema.toDDL()
    return map_batches(
        valid_df, encode_batch, f"{passthrough_ddl}, code binary, error long"
    )


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from ``code``, using the midpoint of each fixed-point interval."""
    components = (codebooks.entries + 0.5) / codebooks.scale
    lookup_tables = from_json(
        lit(str(components.tolist())), "array<array<array<double>>>"
    )

    def decode_subvector(table: Column, position: Column) -> Column:
        return table[
            conv(F.hex(substr(code, position + 1, lit(1))), 16, 10).cast("int")
        ]

    return flatten(transform(lookup_tables, decode_subvector))


def _filter_finite_vectors(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Keep rows whose ``embedding`` has only finite components. Spark sorts NaN above infinity."""
    embedding = col("embedding")
    has_no_null_or_inf = array_contains(embedding, lit(float("inf"))).eqNullSafe(False)
    df = vectors.select(
        col("vec_id").cast("long"), *passthrough_cols, embedding.cast("array<double>")
    )
    return df.filter(
        has_no_null_or_inf & (_max_abs_component(embedding) < float("inf"))
    )


def _max_abs_component(embedding: Column) -> Column:
    return greatest(array_max(embedding), -array_min(embedding))


def _infer_dimensions(valid_df: DataFrame, num_subvectors: int, scale: int) -> int:
    """Return the vector length to train on after checking for overflow, or 0 if none qualifies."""
    length = size("embedding")
    most_common = (
        valid_df.filter(length % num_subvectors == 0)
        .groupBy(length.alias("length"))
        .agg(
            count("*").alias("vectors"),
            F.max(_max_abs_component(col("embedding"))).alias("largest"),
        )
        .orderBy(desc("vectors"), "length")
        .first()
    )
    if most_common is None:
        return 0
    _check_overflow(
        most_common.largest * scale + 1, most_common.length, most_common.vectors
    )
    return most_common.length


def _check_overflow(max_abs: float, dimensions: int, num_vectors: int) -> None:
    if max_abs * max(4 * max_abs * dimensions, num_vectors) > _INT64_MAX:
        raise StaffLedgerError(
            "the components are too large for exact sums; use a lower scale"
        )


def _split_into_subvectors(
    embeddings: pa.ListArray, num_subvectors: int, scale: int
) -> np.ndarray:
    """Convert equal-length vectors to fixed-point, with shape (position, vector, component)."""
    scaled = np.floor(embeddings.flatten().to_numpy() * scale)
    fixed_point = np.clip(scaled, -_INT64_MAX / 2, _INT64_MAX / 2).astype(np.int64)
    return fixed_point.reshape(len(embeddings), num_subvectors, -1).swapaxes(0, 1)


def _count_distinct_subvectors(
    valid_df: DataFrame, num_subvectors: int, scale: int
) -> DataFrame:
    """Count each (``position``, ``part``) as ``weight``, sorted so shared prefixes are adjacent."""

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        tries = [
            PartTrie(points)
            for points in _split_into_subvectors(
                batch["embedding"], num_subvectors, scale
            )
        ]
        leaves = np.concatenate([trie.leaves for trie in tries])
        return [
            np.repeat(
                np.arange(num_subvectors, dtype=np.int32),
                [len(trie.leaves) for trie in tries],
            ),
            to_list_array(leaves.ravel(), np.arange(len(leaves) + 1) * leaves.shape[1]),
            np.concatenate([trie.leaf_weights for trie in tries]),
        ]

    schema = "position int, part array<long>, weight long"
    return materialize(
        map_batches(valid_df.select("embedding"), deduplicate_batch, schema)
        .repartitionByRange("position", "part")
        .groupBy("position", "part")
        .agg(F.sum("weight").alias("weight"))
        .sortWithinPartitions("position", "part")
    )


def _update_centroids(subvector_counts: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    subvector_dim = centroids.shape[2]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = np.zeros_like(centroids)
        sums = np.zeros_like(centroids)
        for batch in batches:
            positions = batch["position"].to_numpy()
            counts = batch["weight"].to_numpy()
            subvectors = batch["part"].flatten().to_numpy().reshape(-1, subvector_dim)
            for position in np.unique(positions):
                mask = positions == position
                assignment = PartTrie(subvectors[mask], counts[mask]).assign(
                    centroids[position]
                )
                weights[position] += assignment.weights[:, None]
                sums[position] += assignment.sums
        cells = np.flatnonzero(weights)
        yield pa.record_batch(
            {"cell": cells, "sum": sums.flat[cells], "weight": weights.flat[cells]}
        )

    partial_sums = subvector_counts.mapInArrow(
        aggregate_partition, "cell long, sum long, weight long"
    )
    new_centroids = centroids.copy()
    for cell, total, weight in (
        partial_sums.groupBy("cell").sum("sum", "weight").collect()
    ):
        new_centroids.flat[cell] = total // weight
    return new_centroids
