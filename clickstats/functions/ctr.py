"""The click-through rates in use.

Experiments and reports define CTR differently, and both are kept:

* experiment CTR: clicks / views unrounded in binary64, 0.0 without views
  (decides winners);
* snapshot CTR: the exact quotient rounded half to even at 6 places, as
  decimal(10,6), 0 without views (stored per variant);
* report CTR: the exact quotient rounded half up at 2 places, as a double,
  NULL without impressions, and not capped at 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def experiment_ctr(views: Column, clicks: Column) -> Column:
    return F.when(views > 0, clicks.cast("double") / views.cast("double")).otherwise(F.lit(0.0))


def snapshot_ctr(views: Column, clicks: Column) -> Column:
    """Half-even rounding at 6 places done on integers, so no binary rounding leaks in.

    With q and r the quotient and remainder of 1,000,000 * clicks by views,
    q rounds up when 2r > views, or when 2r = views and q is odd.
    """
    scaled = clicks.cast("decimal(38,0)") * F.lit(1_000_000).cast("decimal(38,0)")
    wide_views = F.when(views > 0, views).cast("decimal(38,0)")
    remainder = scaled % wide_views
    # (scaled - remainder) is a multiple of views, so this division is exact.
    quotient = ((scaled - remainder) / wide_views).cast("decimal(38,0)")
    up = (remainder * 2 > wide_views) | ((remainder * 2 == wide_views) & (quotient % 2 == 1))
    micros = quotient + F.when(up, 1).otherwise(0)
    rounded = (micros / F.lit(1_000_000).cast("decimal(38,0)")).cast("decimal(10,6)")
    return F.when(views > 0, rounded).otherwise(F.lit(0).cast("decimal(10,6)"))


def report_ctr(clicks: Column, impressions: Column) -> Column:
    """floor((200 * clicks + impressions) / (2 * impressions)) / 100, NULL without impressions."""
    numerator = clicks * 200 + impressions
    denominator = F.when(impressions > 0, impressions * 2)
    # numerator - remainder is a multiple of the denominator: an exact integer quotient.
    hundredths = ((numerator - numerator % denominator) / denominator).cast("long")
    return F.when(impressions > 0, hundredths.cast("double") / F.lit(100.0))


def percent_gap(first: Column, second: Column) -> Column:
    """(first - second) / second * 100 in binary64, rounded half away from zero to 2 places.

    Spark rounds a double through its shortest decimal text, so the rounding
    acts on the printed value, not on the binary one. NULL when either input
    is NULL or the second is 0.
    """
    return F.when(second != 0, F.round((first - second) / second * F.lit(100.0), 2))
