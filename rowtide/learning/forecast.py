"""Revenue forecasting with a linear trend and weekly seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    size,
    struct,
    try_divide,
)

_DAYS_PER_WEEK = 7


def forecast_revenue(
    daily_revenue: DataFrame, today: Column, horizon_days: int = 14
) -> DataFrame:
    """Fit a shared slope and per-weekday intercepts by least squares, and forecast from `today`.

    With an intercept per weekday, the optimal slope is the pooled within-weekday covariance of day
    and revenue divided by the pooled variance of day, so two aggregations give the exact fit. The
    fit requires every weekday to be observed, and at least one twice; otherwise the result is empty.

    Args:
        daily_revenue: The gold daily revenue table.
        today: A constant date. This and later days are incomplete and are excluded from training.
    """
    history = daily_revenue.filter(
        (col("order_date_day") < today) & col("total_revenue").isNotNull()
    )
    day_offset = datediff("order_date_day", today).alias("day")
    training_df = history.select(
        day_offset, col("total_revenue").cast("double").alias("revenue")
    )

    weekday_stats = training_df.groupBy(
        pmod("day", lit(_DAYS_PER_WEEK)).alias("weekday")
    ).agg(
        struct(avg("day").alias("day"), avg("revenue").alias("revenue")).alias(
            "centre"
        ),
        regr_sxy("revenue", "day").alias("covariation"),
        regr_sxx("revenue", "day").alias("variation"),
    )
    model = weekday_stats.agg(
        try_divide(F.sum("covariation"), F.sum("variation")).alias("slope"),
        map_from_entries(collect_list(struct("weekday", "centre"))).alias("centres"),
    ).filter(col("slope").isNotNull() & (size("centres") == _DAYS_PER_WEEK))

    horizon_df = model.withColumn(
        "day", explode(sequence(lit(0), lit(horizon_days - 1)))
    )
    weekday_means = col("centres")[col("day") % _DAYS_PER_WEEK]
    prediction = weekday_means["revenue"] + col("slope") * (
        col("day") - weekday_means["day"]
    )
    return horizon_df.select(
        date_add(today, "day").alias("forecast_day"),
        prediction.alias("forecast_revenue"),
    )
