"""Where regular expressions match in a text, with column functions alone.

Offsets count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Array elements that one running total adds up directly; more are first summed by block.
_BLOCK = 256
SPAN = "struct<start:int,end:int,text:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def running_total(values: Column) -> Column:
    """For each element of an int array, the sum up to and including it."""

    def by_block(v: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / _BLOCK).cast("int"))
        return let(
            F.transform(blocks, lambda b: _total(F.slice(v, b * _BLOCK + 1, F.lit(_BLOCK)))),
            lambda sums: F.transform(
                v,
                lambda _, i: _total(F.slice(sums, F.lit(1), F.floor(i / _BLOCK).cast("int")))
                + _total(F.slice(v, i - i % _BLOCK + 1, i % _BLOCK + 1)),
            ),
        )

    return let(values, lambda v: F.when(F.size(v) > 0, by_block(v)).otherwise(F.array().cast("array<int>")))


def regex_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``, as an array of (start, end, text).

    The text between matches gives their offsets: a match starts after all earlier matches and gaps.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def located(m: Column) -> Column:
        steps = let(
            F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)),
            lambda gaps: F.transform(
                m, lambda _, i: F.get(gaps, i) + F.coalesce(F.length(F.get(m, i - 1)), F.lit(0))
            ),
        )
        return let(
            running_total(steps),
            lambda starts: F.transform(
                m,
                lambda x, i: F.struct(
                    F.get(starts, i).alias("start"), (F.get(starts, i) + F.length(x)).alias("end"), x.alias("text")
                ),
            ),
        )

    return let(found, lambda m: F.when(F.size(m) > 0, located(m)).otherwise(F.array().cast(f"array<{SPAN}>")))


def listed(findings: Column) -> Column:
    """Findings as one string, ``kind:start:end`` joined by commas."""
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","
    )


def count_of(findings: Column, kind: str) -> Column:
    """How many findings are of ``kind``."""
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")
