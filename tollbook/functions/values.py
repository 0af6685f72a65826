"""Column helpers for strict parsing, comparison and search."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, concat_ws, get, lit, transform, when

_INTEGER_TYPES = {32: "int", 64: "bigint"}


def parse_integer(text: Column, bits: int = 64) -> Column:
    """Parse an optional sign and ASCII digits, returning null if malformed or wider than `bits`.

    A plain cast would also accept surrounding whitespace.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(_INTEGER_TYPES[bits]))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of true conditions, or an empty string if none."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL's IS DISTINCT FROM."""
    return ~left.eqNullSafe(right)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def bisect(items: Column, size: int, predicate: Callable[[Column], Column]) -> Column:
    """Binary-search a sorted array of `size` items to count the leading matches of `predicate`."""
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(max(size, 1).bit_length())))
    )

    def advance(count: Column, stride: Column) -> Column:
        return when(
            predicate(get(items, count + stride - 1)), count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
