"""Row selection that keeps predicates above the projections computing their inputs.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the predicate. For cheap columns that is what we want (the
filter reaches the scan), but for verdicts computed by long expression
chains (JSON validation, time parsing) it duplicates the work: the predicate
recomputes what the projection computes anyway. Selecting rows through a
generator keeps the predicate above, because filters do not move below a
Generate on the columns it produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame) -> DataFrame:
    """``df`` unchanged, but later filters stay above the projections that computed it."""
    return keep_rows(df, F.lit(True))


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, selected after all columns are computed.

    A plain filter on a verdict column would be pushed below the projections
    that compute it, inlining the whole validation into the predicate and
    evaluating it twice. Turning each kept row into a one-element array and
    unnesting it keeps the predicate above the projections.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
