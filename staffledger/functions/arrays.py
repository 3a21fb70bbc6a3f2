"""Prefix scan over an array, for calculations in which each step depends on the previous result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    element_at,
    flatten,
    lit,
    sequence,
)

_CHUNK_SIZE = 128


def scan_left(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``initial`` followed by ``merge(state, item)`` for each item in turn.

    Appending to an array copies it, so the states are accumulated in chunks and flattened once.
    ``merge`` must return the same type as ``initial``.
    """

    def scan_chunk(start_state: Column, offset: Column) -> Column:
        return aggregate(
            F.slice(items, offset + 1, _CHUNK_SIZE),
            array(start_state),
            lambda states, item: array_append(
                states, merge(element_at(states, -1), item)
            ),
            lambda states: F.slice(states, 2, _CHUNK_SIZE),
        )

    def append_chunk(chunks: Column, offset: Column) -> Column:
        last_state = element_at(element_at(chunks, -1), -1)
        return array_append(chunks, scan_chunk(last_state, offset))

    offsets = sequence(lit(0), array_size(items), lit(_CHUNK_SIZE))
    return aggregate(offsets, array(array(initial)), append_chunk, flatten)
