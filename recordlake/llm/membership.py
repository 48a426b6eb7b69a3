"""A filter of fixed size that lets few rows through besides those with wanted keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def may_be_among(keys: DataFrame, column: Column) -> Column:
    """True for every value of ``column`` that is in ``keys`` (one column), and for some others.

    Put before a join, it saves shuffling long rows that match nothing.  The more keys,
    the more others pass; the join behind it decides.
    """
    bit = F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_BITS))
    bits = keys.select(F.shiftright(bit, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")).alias("bit"))
    words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 6, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def passes(bits: pa.Array) -> pa.Array:
        at = bits.to_numpy()
        return pa.array(shared.value[at >> 6] >> (at & 63) & 1 == 1)

    return passes(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))
