"""Sets of keys as bit maps of a fixed size, for use inside tasks.

A map never misses a key that it holds.  Two keys may share a bit, so it can let
others through; exact steps follow wherever that matters.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a map, as a power of two (8 MB).
BITS = 26


def bit_map(keys: DataFrame, bits: int = BITS) -> np.ndarray:
    """The map of the first column of ``keys``, text or binary."""
    spot = F.shiftrightunsigned(F.xxhash64(keys.columns[0]), 64 - bits)
    words = (keys.select(F.shiftrightunsigned(spot, 6).alias("word"),
                         spot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    found = np.zeros(1 << (bits - 6), np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint8)


def in_map(found: np.ndarray, keys: list[bytes]) -> np.ndarray:
    """Whether each key may be in the map."""
    spare = np.uint64(64 - (8 * len(found)).bit_length() + 1)
    spots = np.fromiter((xxhash.xxh64_intdigest(key, 42) for key in keys), np.uint64, len(keys)) >> spare
    return found[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8) & 1 == 1
