"""Calendar keys. Weeks run from Monday to Sunday, and each period is identified by its start date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.arithmetic import ColumnOrName

MONDAY, SATURDAY = 0, 5


def week_start(day: ColumnOrName = "sales_date") -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week").alias("week_start")


def month_start(day: ColumnOrName = "sales_date") -> Column:
    """Return the first day of the month containing `day`."""
    return F.trunc(day, "month").alias("month_start")


def month_ordinal(day: ColumnOrName) -> Column:
    """Return a month index that is consecutive across years, for window frames over calendar months."""
    return F.year(day) * 12 + F.month(day)


def last_monday_of_month(day: ColumnOrName) -> Column:
    """Return the last Monday of the month containing `day`."""
    return F.trunc(F.last_day(day), "week")


def calendar_columns(day: ColumnOrName, *names: str) -> dict[str, Column]:
    """Return the requested calendar attributes of `day` (all by default) as a dict for `withColumns`."""
    attributes = {
        "year_no": F.year,
        "quarter_no": F.quarter,
        "month_no": F.month,
        "month_start": month_start,
        "month_name": F.monthname,
        "week_start": week_start,
        "week_no": F.weekofyear,
        "day_of_week": F.weekday,
        "is_weekend": lambda value: F.weekday(value) >= SATURDAY,
    }
    return {name: attributes[name](day) for name in names or attributes}
