"""Column expressions for processing a text's arrays within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Otherwise Spark re-evaluates it at every reference, and for every element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, operation: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive scan, such as a running sum or maximum, over non-negative numbers.

    Each pass doubles the stride (Hillis and Steele, 1986). Appending one result at a time would
    copy the array for every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(acc, lambda x, i: operation(x, before(acc, i, stride)))

    def scan(bound: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(bound), lit(1))).cast("int"))
        return aggregate(exponents, bound, scan_step)

    return let(values, scan)


def before(values: Column, index: Column, offset: Column | int = 1) -> Column:
    """Return the element at ``index - offset``, or 0 if it is null or out of bounds."""
    return coalesce(get(values, index - offset), lit(0))


def total(values: Column) -> Column:
    """Sum an array of numbers or booleans as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x.cast("double"))
