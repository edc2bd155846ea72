"""Top-down forecasting of monthly amounts for many small regions."""

from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.text import recode
from tableprep.functions.times import calendar_months_between

# When computing regional shares, a sale's weight is multiplied by this factor for each year of age.
_YEARLY_DECAY = 0.7


def forecast_by_region(
    monthly: DataFrame, region: str, month: str, amount: str, start: date, months: int
) -> DataFrame:
    """Return each region's ``forecast`` for ``months`` months from ``start``, based on the preceding months.

    A single region is too noisy to estimate trend or seasonality, so the total across regions is projected and
    then allocated by each region's long-run share. Only the monthly totals are collected to the driver. Both steps
    are robust to one outlier month of any size: the projection uses medians, and each share is a trimmed mean.
    """
    history = monthly.withColumn(
        "age", calendar_months_between(month, F.lit(start))
    ).filter(F.col("age") >= 1)
    totals = dict(history.groupBy("age").agg(F.sum(amount).cast("double")).collect())
    min_age = min(totals, default=1)
    decayed_totals = {
        age: value * _YEARLY_DECAY ** ((age - min_age) / 12)
        for age, value in totals.items()
    }
    decayed_amount = F.col(amount) * F.pow(
        F.lit(_YEARLY_DECAY), (F.col("age") - min_age) / 12
    )
    grand_total = F.lit(float(sum(decayed_totals.values())))
    peak_month_total = recode(
        F.max_by("age", F.struct(decayed_amount, "age")), decayed_totals or {0: 0.0}
    )
    trimmed_share = F.try_divide(
        F.sum(decayed_amount) - F.max(decayed_amount), grand_total - peak_month_total
    )
    share = F.coalesce(
        trimmed_share, F.try_divide(F.sum(decayed_amount), grand_total), F.lit(0.0)
    )
    shares = history.groupBy(region).agg(share.alias("share"))
    projected = shares.select(
        "*", F.posexplode(F.lit(project_totals(totals, months))).alias("ahead", "total")
    )
    return projected.select(
        region,
        F.add_months(F.lit(start), F.col("ahead")).alias(month),
        (F.col("share") * F.col("total")).alias("forecast"),
    )


def project_totals(totals: Mapping[int, float], months: int) -> list[float]:
    """Extrapolate a monthly series keyed by age in months, where 1 is the last month before the forecast.

    The trend repeats the latest year-over-year change, and a month's seasonality is its median share across complete
    years. A year's level is the median of its deseasonalized months. With less than a year of history, the forecast
    is the median monthly total.
    """
    span = max(totals, default=1)
    years = [
        [totals.get(12 * year + 12 - offset, 0.0) for offset in range(12)]
        for year in range(span // 12)
    ]
    seasonal = [
        median(shares)
        for shares in zip(
            *([value / sum(year) for value in year] for year in years if any(year))
        )
    ]
    if not any(seasonal):
        return [
            float(median(totals.get(age, 0.0) for age in range(1, span + 1)))
        ] * months
    levels = [
        median(value / share for value, share in zip(year, seasonal) if share)
        for year in years[:2]
    ]
    growth = levels[0] - levels[-1]
    return [
        max(levels[0] + growth * (1 + offset // 12), 0.0) * seasonal[offset % 12]
        for offset in range(months)
    ]
