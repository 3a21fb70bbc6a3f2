"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

Based on Abbas et al., "SemDeDup" (2023). In addition, a vector near a cell boundary is also assigned
to the neighbouring cell, so duplicates on opposite sides of a boundary are rarely missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    first,
    forall,
    lit,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from staffledger.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from staffledger.llm.execution import bounded_sample, map_groups, materialize
from staffledger.llm.groups import TILE_COLUMNS, assign_tiles, add_component
from staffledger.operators.components import connected_components
from staffledger.operators.skew import salted_join

THRESHOLD = 0.95
SAMPLE_SIZE = 50_000
SAMPLE_BYTES = 64 << 20
BORDER_SIGMAS = 3.0
BLOCK_ROWS = 1024

_ITERATIONS = 10
_FEWEST_SAMPLES_PER_CELL = 8


class Cells(NamedTuple):
    """Unit centroids and the boundary margin (``reach``) for assignment to secondary cells."""

    centroids: np.ndarray
    reach: float

    def locate(self, vectors: np.ndarray) -> pa.ListArray:
        """Return each unit vector's primary (nearest) cell, followed by its secondary cells."""
        cosines = vectors @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
        distances = np.sqrt(
            np.maximum(2 - 2 * self.centroids[nearest] @ self.centroids.T, 0)
        )
        is_secondary = cosine_gaps < self.reach * distances
        is_secondary[np.arange(len(nearest)), nearest] = False
        offsets = lengths_to_offsets(is_secondary.sum(axis=1))
        cells = np.insert(np.nonzero(is_secondary)[1], offsets[:-1], nearest).astype(
            np.int32
        )
        return to_list_array(cells, offsets + np.arange(len(offsets)))


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    sample_size: int = SAMPLE_SIZE,
    border_sigmas: float = BORDER_SIGMAS,
    block_rows: int = BLOCK_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Group rows whose ``embedding`` cosine similarity (in float64) is at least ``threshold``.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that id).

    Centroids are fitted on at most ``sample_size`` distinct vectors, further capped by
    ``sample_bytes``. Every vector is then assigned to cells. If two centroids tie, the first is its
    primary cell and the other is secondary. There are no false positives. Links across a cell
    boundary can be missed: raising ``border_sigmas`` improves recall, and infinity misses none.
    Identical vectors are compared once, and cells are processed in blocks of about ``block_rows``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different lengths are not linked to each other. A row with a null id has no links and
    is kept with a null component. Duplicate rows count as ordinary copies, and rows with the same id
    share its component. Empty input returns no rows, and extra columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    hashed = _add_digest(embeddings)
    deduped = materialize(
        hashed.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    (max_dim,) = deduped.agg(F.max(size("embedding"))).first()
    sample_size = min(sample_size, math.ceil(sample_bytes / (8 * (max_dim or 1))))
    cells = _fit_cells(deduped, threshold, sample_size, border_sigmas)
    edges = materialize(_compare_within_cells(deduped, cells, threshold, block_rows))
    components = connected_components(edges, "vec_id", "linked_id")
    link_counts = edges.groupBy("vec_id").agg(F.sum("partners").alias("partners"))
    digest_stats = add_component(
        deduped.join(link_counts, "vec_id", "left"), "vec_id", components
    ).select(
        "digest",
        "component",
        (zeroifnull("partners") + col("copies") - 1).alias("n_links"),
    )
    component_id = coalesce("component", "vec_id")
    return salted_join(
        hashed.drop("embedding"), digest_stats, "digest", "vec_id", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def spherical_k_means(vectors: np.ndarray, count: int) -> np.ndarray:
    """Fit ``count`` unit centroids. ``vectors`` must be unit length and in random order."""
    centroids = vectors[:count].copy()
    blocks = np.array_split(vectors, math.ceil(len(vectors) / BLOCK_ROWS))
    for _ in range(_ITERATIONS):
        nearest = np.concatenate(
            [(block @ centroids.T).argmax(axis=1) for block in blocks]
        )
        sums = np.stack(
            [np.bincount(nearest, column, count) for column in vectors.T], axis=1
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _add_digest(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of each vector, or null if the id is null or the vector invalid."""
    vec_id, vector = col("vec_id").cast("long"), col("embedding")
    # Single-precision vectors are upcast only inside tasks, which halves storage and shuffle size.
    if dict(embeddings.dtypes)["embedding"] != "array<float>":
        vector = vector.cast("array<double>")
    is_valid = (
        vec_id.isNotNull()
        & forall(vector, lambda value: F.abs(value) < math.inf)
        & exists(vector, lambda value: value != 0)
    )
    digest = concat_ws(":", *(F.hex(xxhash64(lit(seed), vector)) for seed in (1, 2)))
    return embeddings.select(vec_id, vector, when(is_valid, digest).alias("digest"))


def _fit_cells(
    deduped: DataFrame, threshold: float, sample_size: int, sigmas: float
) -> Cells:
    """Fit about ``sqrt(n)`` cells for ``n`` vectors, balancing assignment and comparison costs."""
    sample = (
        bounded_sample(deduped, col("digest"), sample_size)
        .select("embedding")
        .toArrow()
    )
    if not len(sample):
        return Cells(np.ones((1, 1)), 0.0)
    embeddings = sample["embedding"].combine_chunks()
    vectors = _to_unit_vectors(
        embeddings, int(np.median(pc.list_value_length(embeddings)))
    )
    n_cells = min(
        math.isqrt(deduped.count()), math.ceil(len(vectors) / _FEWEST_SAMPLES_PER_CELL)
    )
    # If a boundary separates two linked vectors, one lies within half their distance of it. Projected
    # onto one direction, that distance shrinks with the square root of the effective dimensionality.
    centred = vectors - vectors.mean(axis=0)
    scatter = (
        centred.T @ centred if len(centred) > centred.shape[1] else centred @ centred.T
    )
    effective_dim = (
        np.trace(scatter) ** 2 / np.square(scatter).sum() if scatter.any() else 1.0
    )
    half_distance = math.sqrt(2 - 2 * threshold) / 2
    margin = half_distance * min(1.0, sigmas / math.sqrt(effective_dim))
    return Cells(spherical_k_means(vectors, n_cells), margin)


def _compare_within_cells(
    deduped: DataFrame, cells: Cells, threshold: float, block_rows: int
) -> DataFrame:
    """Return each linked vector's link count and minimum connected id, per tile."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                unit_vectors = _to_unit_vectors(
                    block["embedding"], cells.centroids.shape[1]
                )
                yield block.append_column("cells", cells.locate(unit_vectors))

    vectors = deduped.drop("digest")
    assigned_schema = vectors.withColumn("cells", lit(None).cast("array<int>")).schema
    assigned = materialize(vectors.mapInArrow(assign_cells, assigned_schema))
    members = assigned.withColumns(
        {"cell": explode("cells"), "width": size("embedding")}
    )
    is_primary = col("cell") == col("cells")[0]
    tiles = assign_tiles(members, "cell", "vec_id", is_primary, lit(1 / block_rows))
    compare = partial(_compare_tile, threshold=threshold)
    schema = "vec_id long, partners long, linked_id long"
    return map_groups(tiles, ["cell", "width", *TILE_COLUMNS], compare, schema)


def _compare_tile(tile: pa.Table, threshold: float) -> list:
    """Compare a block of a cell's primary members with a block of primary or secondary members."""
    cell, width, left_block, right_block = (
        tile[key][0].as_py() for key in ("cell", "width", *TILE_COLUMNS)
    )
    blocks, ids, copies = (
        tile[name].to_numpy() for name in ("block", "vec_id", "copies")
    )
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    vectors = _to_unit_vectors(tile["embedding"].combine_chunks(), width)
    is_linked = vectors[left] @ vectors[right].T >= threshold
    src, dst = np.nonzero(
        np.triu(is_linked, 1) if left_block == right_block else is_linked
    )
    src, dst = left[src], right[dst]

    # Vectors assigned to each other's primary cell are compared twice. Count only the lower cell id.
    cells = tile["cells"].combine_chunks()
    primary_cells = pc.list_element(cells, 0).to_numpy()
    assignments = (
        pc.list_parent_indices(cells).to_numpy() << 32 | cells.flatten().to_numpy()
    )
    is_counted = (primary_cells[dst] < cell) & np.isin(
        src << 32 | primary_cells[dst], assignments
    )
    src, dst = src[~is_counted], dst[~is_counted]

    sources = np.concatenate([src, dst])
    targets = np.concatenate([dst, src])
    counts = np.bincount(sources, copies[targets], len(tile)).astype(np.int64)
    return [
        column[counts > 0]
        for column in (ids, counts, _find_component_ids(ids, sources, targets))
    ]


def _find_component_ids(
    ids: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's connected component within a tile."""
    min_ids = ids.copy()
    while (min_ids[sources] != min_ids[targets]).any():
        np.minimum.at(min_ids, sources, min_ids[targets])
    return min_ids


def _to_unit_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width`` and return them as L2-normalised matrix rows."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    n_kept = np.minimum(lengths, width)
    matrix = np.zeros((len(embeddings), width))
    values = embeddings.flatten().to_numpy()
    matrix[np.arange(width) < n_kept[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], n_kept)
    ]
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
