"""Top-down forecasting of weekly approved tickets per destination.

Individual destinations are too noisy to estimate seasonality, so the total is forecast first, as
its recent level times a seasonal factor from the same weeks a year earlier. It is then allocated by
each destination's recency-weighted share. Only about a year of weekly totals is collected to the
driver.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from fareledger.functions.tickets import APPROVED, has_status, sum_or_zero
from fareledger.operators.cleaning import fill_destination
from fareledger.sources.scratch import materialize

_WEEKS_PER_YEAR = 52
_LEVEL_WEEKS = 6
_SHARE_HALF_LIFE_WEEKS = 26
# Pseudo-count added to each week's tickets to shrink seasonal factors towards 1.
_PRIOR_TICKETS = 50


def forecast_totals(weekly_totals: Mapping[int, int], weeks: int) -> list[float]:
    """Forecast totals for weeks 0, 1, ... from weeks -1, -2, ..., treating missing weeks as 0."""

    def mean_between(first_week: int, last_week: int) -> float:
        return fmean(
            weekly_totals.get(week, 0) for week in range(first_week, last_week + 1)
        )

    level = mean_between(-_LEVEL_WEEKS, -1)
    year_ago = -_WEEKS_PER_YEAR
    if not all(
        weekly_totals.get(week) for week in range(year_ago - _LEVEL_WEEKS, year_ago)
    ):
        return [level] * weeks
    last_year_level = (
        mean_between(year_ago - _LEVEL_WEEKS, year_ago - 1) + _PRIOR_TICKETS
    )
    last_year_weeks = (year_ago + week % _WEEKS_PER_YEAR for week in range(weeks))
    return [
        level
        * (mean_between(week - 1, min(week + 1, -1)) + _PRIOR_TICKETS)
        / last_year_level
        for week in last_year_weeks
    ]


def forecast_demand(sales: DataFrame, cutoff: date, weeks: int = 8) -> DataFrame:
    """Return weekly forecast and actual tickets per destination, starting at the cutoff.

    Only destinations with approved sales before the cutoff are included.
    """
    week, tickets = col("week"), col("count")
    week_of_sale = floor(datediff("purchase_date", lit(cutoff)) / 7)
    history_df = materialize(
        fill_destination(sales)
        .filter(has_status(APPROVED) & (week_of_sale < weeks))
        .groupBy("destination", week_of_sale.alias("week"))
        .count(),
        "weekly-tickets",
    )
    recent_df = history_df.filter(week.between(-_WEEKS_PER_YEAR - _LEVEL_WEEKS, -1))
    totals = forecast_totals(
        dict(recent_df.groupBy(week).sum("count").collect()), weeks
    )

    weight = F.sum(when(week < 0, tickets * F.pow(2.0, week / _SHARE_HALF_LIFE_WEEKS)))
    total_weight = history_df.agg(weight).first()[0] or 1.0
    actuals = (sum_or_zero(when(week == offset, tickets)) for offset in range(weeks))
    return (
        history_df.groupBy("destination")
        .agg((weight / total_weight).alias("share"), array(*actuals).alias("sold"))
        .filter(isnotnull("share"))
        .select("*", posexplode("sold").alias("week", "actual_tickets"))
        .select(
            "destination",
            date_add(lit(cutoff), week * 7).alias("week_start"),
            "actual_tickets",
            (col("share") * get(lit(totals), week)).alias("forecast_tickets"),
        )
    )
