"""A filter of 64-bit hashes that has the same size whatever it holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2 ** FILTER_BITS bits, 16 MB: with more hashes more others pass by chance, but none is lost.
FILTER_BITS = 27
#: The bits are set in so many parts, each by one task.
SLICES = 64


def _slices(batches):
    """The filter's bits of the slices whose hashes a task gets."""
    bits, size = {}, (1 << FILTER_BITS) // SLICES
    for batch in batches:
        place = (batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        for i in np.unique(place // size).tolist():
            bits.setdefault(i, np.zeros(size, bool))[place[place // size == i] % size] = True
    for i, own in bits.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([i]), "bits": pa.array([np.packbits(own, bitorder="little").tobytes()], pa.binary())})


def filter_of(hashes: DataFrame) -> Broadcast:
    """The filter that lets the hashes through that ``hashes`` has in its only column, for use on executors."""
    slice_ = F.shiftrightunsigned(hashes.columns[0], 65 - SLICES.bit_length())
    bits = np.zeros((SLICES, (1 << FILTER_BITS) // SLICES // 8), np.uint8)
    for r in hashes.repartition(SLICES, slice_).mapInArrow(_slices, "slice long, bits binary").collect():
        bits[r.slice] |= np.frombuffer(r.bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits.tobytes())


def passes(known: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter lets through: all that it holds, and a few others."""
    place = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return np.frombuffer(known.value, np.uint8)[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
