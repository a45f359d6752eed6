"""Red/amber/green (RAG) statuses. A null metric has a null status, so it is never mistaken for poor performance.

Tables and KPI cards serve different audiences and use different thresholds for the same metric.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.arithmetic import ColumnOrName, as_column
from storelens.functions.codes import translate

GREEN, AMBER, RED = "GREEN", "AMBER", "RED"

# Dashboard colour for each status.
STATUS_COLOURS = {GREEN: "#1A7A4A", AMBER: "#E59B1C", RED: "#B03A2E"}

# A revenue index below this threshold means the store is underperforming its own trend.
BELOW_TREND_THRESHOLD = 0.95


def traffic_light(is_green: Column, is_at_least_amber: Column) -> Column:
    """Return the best status whose condition is true, or null if the conditions are null."""
    return (
        F.when(is_green, GREEN)
        .when(is_at_least_amber, AMBER)
        .when(~is_at_least_amber, RED)
    )


def status_colour(status: ColumnOrName) -> Column:
    """Return the hex colour for a status."""
    return translate(status, STATUS_COLOURS)


def index_status(index: ColumnOrName) -> Column:
    """Classify the revenue index for tables: green from 1.05, amber from 0.95."""
    index = as_column(index)
    return traffic_light(index >= 1.05, index >= BELOW_TREND_THRESHOLD)


def mom_status(growth_pct: ColumnOrName) -> Column:
    """Classify month-over-month growth for tables: green above 5%, amber above 0%."""
    growth_pct = as_column(growth_pct)
    return traffic_light(growth_pct > 5, growth_pct > 0)


def wape_status(wape_pct: ColumnOrName) -> Column:
    """Classify forecast error (WAPE) for tables: green up to 15%, amber up to 25%."""
    wape_pct = as_column(wape_pct)
    return traffic_light(wape_pct <= 15, wape_pct <= 25)


def index_card_status(index: ColumnOrName) -> Column:
    """Classify the revenue index for KPI cards: amber from 0.9 to 1.05, green above."""
    return _higher_is_better(index, 0.9, 1.05)


def yoy_card_status(growth_pct: ColumnOrName) -> Column:
    """Classify year-over-year growth for KPI cards: amber from 0% to 5%, green above."""
    return _higher_is_better(growth_pct, 0, 5)


def lift_card_status(lift_pct: ColumnOrName) -> Column:
    """Classify promotion lift for KPI cards: amber from 0% to 10%, green above."""
    return _higher_is_better(lift_pct, 0, 10)


def wape_card_status(wape_pct: ColumnOrName) -> Column:
    """Classify forecast error (WAPE) for KPI cards: amber from 20% to 30%, green below."""
    return _lower_is_better(wape_pct, 20, 30)


def bias_card_status(bias_pct: ColumnOrName) -> Column:
    """Classify absolute forecast bias for KPI cards: amber from 5% to 10%, green below."""
    return _lower_is_better(F.abs(bias_pct), 5, 10)


def _higher_is_better(
    value: ColumnOrName, amber_min: float, amber_max: float
) -> Column:
    return traffic_light(as_column(value) > amber_max, as_column(value) >= amber_min)


def _lower_is_better(value: ColumnOrName, amber_min: float, amber_max: float) -> Column:
    return traffic_light(as_column(value) < amber_min, as_column(value) <= amber_max)
