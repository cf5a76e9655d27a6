"""How likely a teaser is clicked, learnt from earlier events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstats.operators.reports import REPORT_YEAR, filter_year

GROUP = ["teaser_id", "country", "device_type"]
# Examples that an overall share counts as for a teaser, and a teaser's share for one of its groups (the last: groups don't count).
TEASER_WEIGHT = 20.0
GROUP_WEIGHTS = (30.0, 100.0, 300.0, 1000.0, 1e12)
LEAST_GAIN = 10.0


def _shrunk(clicks: str, events: str, towards: Column, weight: Column) -> Column:
    known = F.coalesce(F.col(events), F.lit(0)), F.coalesce(F.col(clicks), F.lit(0))
    return (known[1] + weight * towards) / (known[0] + weight)


def _predicted(counts: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Groups with columns ``p_<n>`` for each weight, from their ``n`` and ``c`` in learning; ``events`` are to be scored."""
    total = counts.agg(F.coalesce(F.sum("c") / F.sum("n"), F.lit(0.5)).alias("share"))
    teasers = counts.groupBy("teaser_id").agg(F.sum("n").alias("teaser_n"), F.sum("c").alias("teaser_c"))
    wanted = counts.filter("events > 0").join(teasers, "teaser_id").crossJoin(F.broadcast(total))
    teaser = _shrunk("teaser_c", "teaser_n", F.col("share"), F.lit(TEASER_WEIGHT))
    return wanted.withColumn("teaser_p", teaser).select(
        *GROUP, "events", "clicks", *[_shrunk("c", "n", F.col("teaser_p"), F.lit(w)).alias(f"p_{k}") for k, w in enumerate(weights)]
    )


def predict_clicks(events: DataFrame, year: int = REPORT_YEAR, first_scored_month: int = 10) -> DataFrame:
    """Click chances by teaser, country and device for the rest of the year, from its months before.

    A group's click share is drawn towards its teaser's, and that towards the
    share of all examples, the more the fewer examples there are. How much a
    group's own share counts is chosen on the last month of learning, predicted
    from those before it. Scored events do not influence any chance.
    """
    examples = filter_year(events, year, [*GROUP, "event_type"]).filter(
        F.col("teaser_id").isNotNull() & F.col("event_type").isin("click", "impression")
    )
    held_out, scored = (dt.datetime(year, month, 1, tzinfo=dt.timezone.utc) for month in (first_scored_month - 1, first_scored_month))
    period = F.when(F.col("event_ts") < F.lit(held_out), 0).when(F.col("event_ts") < F.lit(scored), 1).otherwise(2)
    click = F.col("event_type") == "click"
    # One small row per group; both models and all candidates come from these.
    groups = examples.withColumn("period", period).groupBy(*GROUP).agg(
        *[F.count_if(F.col("period") == p).alias(f"n{p}") for p in range(3)],
        *[F.count_if(click & (F.col("period") == p)).alias(f"c{p}") for p in range(3)],
    )
    trial = _predicted(groups.select(*GROUP, F.col("n0").alias("n"), F.col("c0").alias("c"), F.col("n1").alias("events"), F.col("c1").alias("clicks")), GROUP_WEIGHTS)
    losses = trial.agg(
        *[
            F.coalesce(-F.sum(F.col("clicks") * F.ln(f"p_{k}") + (F.col("events") - F.col("clicks")) * F.ln(1 - F.col(f"p_{k}"))), F.lit(0.0)).alias(f"{k}")
            for k in range(len(GROUP_WEIGHTS))
        ]
    ).first()
    # Groups count only if they help by more than chance would: by a hundredth, and by LEAST_GAIN in all.
    alone = losses[len(losses) - 1]
    gain = max(LEAST_GAIN, alone / 100)
    weight = min((loss + gain * (w != GROUP_WEIGHTS[-1]), w) for loss, w in zip(losses, GROUP_WEIGHTS))[1]
    learnt = groups.select(
        *GROUP, (F.col("n0") + F.col("n1")).alias("n"), (F.col("c0") + F.col("c1")).alias("c"), F.col("n2").alias("events"), F.col("c2").alias("clicks")
    )
    return _predicted(learnt, (weight,)).withColumnRenamed("p_0", "p_click")
