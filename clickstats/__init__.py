"""Spark-native click-through analytics and A/B-test evaluation.

Two families of jobs live here:

* experiment evaluation: validate JSON notification deliveries holding the
  running view and click totals of each A/B-test variant, decide a winner per
  message, and merge the outcome into two keyed state tables (latest result per
  test, latest counters per variant) plus per-record and per-delivery statuses;
* teaser reports: click-through rates per teaser and per teaser and country
  from raw click and impression event logs (tables or semicolon CSV exports).

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark SQL expressions, so Catalyst plans the work and the
same code runs in batch and in Structured Streaming.
"""

from clickstats.session import configure_session, work_location

__all__ = ["configure_session", "work_location"]
