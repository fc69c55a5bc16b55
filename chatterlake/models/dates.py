"""The date dimension."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.sources.warehouse import GOLD, TableSpec, Warehouse

DATES = TableSpec(GOLD, "dim_date", key=("date_day",))


@dataclass(frozen=True)
class Calendar:
    """Reporting date range, from `start` (inclusive) to `end` (exclusive)."""

    start: date = date(2024, 1, 1)
    end: date = date(2030, 12, 31)

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"A calendar from {self.start} until {self.end} has no days."
            )

    def contains(self, day: Column) -> Column:
        """Check whether `day` is in the date dimension. Dates are contiguous, so a range check replaces a join."""
        return day.isNotNull() & (day >= self.start) & (day < self.end)

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension with one row per day. Non-ISO weeks start on Sunday, ISO weeks on Monday."""
        offsets = spark.range(0, (self.end - self.start).days, numPartitions=1)
        day = F.col("date_day")
        sunday = F.date_sub(day, F.dayofweek(day) - 1)
        monday = F.trunc(day, "week")
        quarter_start = F.trunc(day, "quarter")
        year_start = F.trunc(day, "year")
        return offsets.select(
            F.date_add(F.lit(self.start), F.col("id").cast("int")).alias("date_day")
        ).withColumns(
            {
                "prior_date_day": F.date_sub(day, 1),
                "next_date_day": F.date_add(day, 1),
                "prior_year_date_day": F.add_months(day, -12),
                "day_of_week": F.dayofweek(day),
                "day_of_week_iso": F.weekday(day) + 1,
                "day_of_week_name": F.date_format(day, "EEEE"),
                "day_of_week_name_short": F.dayname(day),
                "day_of_month": F.dayofmonth(day),
                "day_of_year": F.dayofyear(day),
                "week_start_date": sunday,
                "week_end_date": F.date_add(sunday, 6),
                "iso_week_start_date": monday,
                "iso_week_end_date": F.date_add(monday, 6),
                "iso_week_of_year": F.weekofyear(day),
                "month_of_year": F.month(day),
                "month_name": F.date_format(day, "MMMM"),
                "month_name_short": F.monthname(day),
                "month_start_date": F.trunc(day, "month"),
                "month_end_date": F.last_day(day),
                "quarter_of_year": F.quarter(day),
                "quarter_start_date": quarter_start,
                "quarter_end_date": F.last_day(F.add_months(quarter_start, 2)),
                "year_number": F.year(day),
                "year_start_date": year_start,
                "year_end_date": F.last_day(F.add_months(year_start, 11)),
            }
        )


DEFAULT_CALENDAR = Calendar()


def read_calendar(warehouse: Warehouse) -> Calendar:
    """Return the date range covered by the warehouse's date dimension."""
    min_date, max_date = (
        warehouse.table(DATES).read().agg(F.min("date_day"), F.max("date_day")).first()
    )
    return Calendar(min_date, max_date + timedelta(days=1))
