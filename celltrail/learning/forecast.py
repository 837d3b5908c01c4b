"""Forecast the daily row volume of a change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_add,
    explode,
    sequence,
    try_divide,
    unix_date,
    var_pop,
    weekday,
)

from celltrail.feed import COMMIT_TIME
from celltrail.functions.times import utc_day
from celltrail.operators.history import build_date_spine

# Two observations per weekday are enough to determine the slope and all seven intercepts.
MIN_HISTORY_DAYS = 14


def forecast_volume(feed_df: DataFrame, horizon: int = 14) -> DataFrame:
    """Return ``forecast_rows`` for each of the next ``horizon`` UTC days, or no rows if history is too short.

    Fit zero-filled daily counts by least squares, with a linear trend and an intercept per weekday.
    The solution is closed-form: the slope pools the within-weekday covariances, and each weekday's
    line passes through its own means.
    """
    daily_counts_df = feed_df.groupBy(utc_day(COMMIT_TIME).alias("day")).count()
    epoch_day = unix_date("day")
    num_days = count("*")
    weekday_stats_df = (
        build_date_spine(daily_counts_df)
        .join(daily_counts_df, "day", "left")
        .fillna(0)
        .groupBy(weekday("day").alias("weekday"))
        .agg(
            num_days.alias("days"),
            F.max("day").alias("last_day"),
            avg(epoch_day).alias("mean_number"),
            avg("count").alias("mean_count"),
            (covar_pop(epoch_day, "count") * num_days).alias("covariation"),
            (var_pop(epoch_day) * num_days).alias("variation"),
        )
    )
    global_window = Window.partitionBy()
    fitted_df = weekday_stats_df.withColumns(
        {
            "slope": try_divide(
                F.sum("covariation").over(global_window),
                F.sum("variation").over(global_window),
            ),
            "days": F.sum("days").over(global_window),
            "last_day": F.max("last_day").over(global_window),
        }
    )
    forecast = col("mean_count") + col("slope") * (epoch_day - col("mean_number"))
    return (
        fitted_df.filter(col("days") >= MIN_HISTORY_DAYS)
        .withColumn(
            "day",
            explode(sequence(date_add("last_day", 1), date_add("last_day", horizon))),
        )
        .filter(weekday("day") == col("weekday"))
        .select("day", forecast.alias("forecast_rows"))
    )
