"""A filter of fixed size for 64-bit values, small enough to give to every task (a Bloom filter)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**27 bits are 16 MB, whatever the data.  With many values the filter lets more others through,
# which costs time; whoever uses it must not depend on it for results.
FILTER_BITS = 27


def filter_of(values: DataFrame, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """The bits of every ``value``: one from its lower and one from its upper half."""
    low = lambda value: value.bitwiseAND(F.lit((1 << filter_bits) - 1))
    slots = values.select(F.explode(F.array(low(F.col("value")), low(F.shiftrightunsigned("value", 32)))).alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(F.lit(63)).cast("int"))
    rows = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << filter_bits - 6, np.uint64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values the filter lets through: all that it was made from and few others."""
    found = np.ones(len(values), bool)
    for shift in (0, 32):
        slot = (values >> np.uint64(shift)) & np.uint64(64 * len(bits) - 1)
        found &= (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0
    return found


def may_be_in(values: DataFrame) -> Callable[[Column], Column]:
    """A test for columns of 64-bit values: true for every ``value`` given here and for few others."""
    bits = values.sparkSession.sparkContext.broadcast(filter_of(values))

    @F.arrow_udf("boolean")
    def found(value: pa.Array) -> pa.Array:
        return pa.array(passes(bits.value, value.to_numpy(zero_copy_only=False).view(np.uint64)))

    return found


def may_repeat(rows: DataFrame, *keys: str) -> Column:
    """Whether another row may have the same ``keys``; where it is false, none has.

    Rows that stand alone need no shuffle.  Finding them shuffles a hash for each row.
    """
    hashed = F.xxhash64(*keys)
    counts = rows.select(hashed.alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    return may_be_in(counts.where("n > 1").select("value"))(hashed)
