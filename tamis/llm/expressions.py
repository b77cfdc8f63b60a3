"""Column expressions over the spans of one document, made of built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once even where a lambda reads it for every element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in log2(size) passes over the array."""

    def widen(sofar: Column, power: Column) -> Column:
        step = F.pow(2, power).cast("int")
        return transform(
            sofar, lambda own, at: coalesce(combine(get(sofar, at - step), own), own)
        )

    def passes(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(passes(array), array, widen))


def split_around_spans(content: Column, spans: Column) -> Column:
    """The parts of a text or binary value around sorted spans with a `start` and an `end`.

    There is one part more than there are spans; between two that overlap, it is empty.
    """

    def parts(whole: Column, cuts: Column) -> Column:
        starts = array_prepend(prefix_scan(cuts["end"], greatest), 0)
        ends = array_append(cuts["start"], length(whole))
        return zip_with(
            starts, ends, lambda start, end: whole.substr(start + 1, end - start)
        )

    return let(content, lambda whole: let(spans, lambda cuts: parts(whole, cuts)))
