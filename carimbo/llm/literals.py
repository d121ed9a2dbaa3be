"""Helpers for building and searching large array literals in Spark expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def array_literal(values: list, data_type: str) -> Column:
    """Encode a list as a single literal. ``F.lit`` would need one expression and one JVM call per element."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)


def count_below(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count entries below ``value`` in an ascending array of length up to ``max_size`` by binary search; 0 if null."""
    strides = lit([1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))])

    def advance(position: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, position + stride - 1) < value, position + stride
        ).otherwise(position)

    return aggregate(strides, lit(0), advance)
