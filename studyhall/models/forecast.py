"""Forecast hourly campus entries by scaling a weekly seasonal profile to the recent weekly level.

Both are exponentially weighted averages over past weeks. The profile (shape) changes slowly and is noisy at
hourly granularity, so its weights decay slowly. The level tracks enrolment and holidays, so its weights decay quickly.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    floor,
    lit,
    weekday,
    when,
)

from studyhall.functions.clock import hour_of_day
from studyhall.functions.events import is_entry
from studyhall.lineage import materialize_with_metrics

# The weight of a week relative to the week after it.
SHAPE_DECAY = 0.95
LEVEL_DECAY = 0.4


def forecast_entries(swipes: DataFrame, cutoff: datetime.date, days: int) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` entries for ``days`` days from the cutoff, fitted on earlier data."""
    age = datediff(lit(cutoff), "date")
    weeks_back = when(age > 0, floor((age - 1) / 7))

    def sum_decayed_entries(decay: float) -> Column:
        return F.sum(col("entries") * F.pow(lit(decay), weeks_back))

    hourly, metrics = materialize_with_metrics(
        swipes.filter(is_entry())
        .groupBy("date", hour_of_day(col("time")).alias("hour"))
        .agg(count("*").alias("entries")),
        weeks=F.max(weeks_back) + 1,
        shape_total=sum_decayed_entries(SHAPE_DECAY),
        level_total=sum_decayed_entries(LEVEL_DECAY),
    )
    scale = 0.0
    if metrics["shape_total"]:
        weekly_level = (
            metrics["level_total"]
            * (1 - LEVEL_DECAY)
            / (1 - LEVEL_DECAY ** metrics["weeks"])
        )
        scale = weekly_level / metrics["shape_total"]
    weekly_profile = hourly.groupBy(weekday("date").alias("weekday"), "hour").agg(
        F.round(sum_decayed_entries(SHAPE_DECAY) * scale, 6).alias("forecast")
    )

    horizon = swipes.sparkSession.range(days * 24).select(
        date_add(lit(cutoff), floor(col("id") / 24).cast("int")).alias("date"),
        (col("id") % 24).cast("int").alias("hour"),
    )
    return (
        horizon.withColumn("weekday", weekday("date"))
        .join(weekly_profile, ["weekday", "hour"], "left")
        .join(hourly, ["date", "hour"], "left")
        .select("date", "hour", col("entries").alias("actual"), "forecast")
        .fillna(0)
    )
