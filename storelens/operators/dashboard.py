"""Build the tables that back the dashboard panels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import bands, bitsets
from storelens.functions.arithmetic import (
    ColumnOrName,
    sum_non_null,
    as_column,
    percent,
    percent_change,
)
from storelens.functions.dates import month_start
from storelens.operators import measures, periods, slices
from storelens.operators.cleaning import (
    clean_rows,
    filter_fact_rows,
    filter_trading_rows,
    filter_valid_forecasts,
)
from storelens.operators.forecast_errors import paired_wape
from storelens.operators.periods import PER_STORE
from storelens.operators.star import dim_store
from storelens.operators.tiers import compute_tiers_from_subtotals
from storelens.plans.pairing import date_span, paired_errors
from storelens.plans.ranking import POSITION, with_position
from storelens.runtime.staging import stage

_CARD_STATUS_RULES = {
    "sales_ytd": lambda _: F.lit(None),
    "yoy_growth": bands.yoy_card_status,
    "revenue_index": bands.index_card_status,
    "promo_lift": bands.lift_card_status,
    "wape": bands.wape_card_status,
    "bias": bands.bias_card_status,
}


def kpi_cards(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the five chain-wide KPI cards and their statuses for each month with sales."""
    chain_months = periods.with_monthly_index(
        measures.build_monthly_summary(filter_fact_rows(sales)), by=()
    )
    chain_months = periods.with_year_to_date(chain_months, by=()).dropna(
        subset="total_sales"
    )
    errors = (
        paired_errors(filter_trading_rows(sales), filter_valid_forecasts(forecasts))
        .groupBy(month_start())
        .agg(paired_wape().alias("wape_pct"))
    )
    cards = _explode_cards(
        sales_ytd=F.col("sales_ytd"),
        yoy_growth=F.col("ytd_growth_pct"),
        revenue_index=F.col("revenue_index"),
        promo_lift=measures.monthly_lift(),
        wape=F.col("wape_pct"),
    )
    return chain_months.join(errors, "month_start", "left").select("month_start", cards)


def build_preset_cards(
    sales: DataFrame, stores: DataFrame, forecasts: DataFrame, presets: DataFrame
) -> DataFrame:
    """Build the KPI cards and a forecast bias card for each preset, with status and colour.

    Year-to-date measures and the index baseline are evaluated at the preset's anchor month: the latest
    selected month in which the chain traded. The other measures cover the preset's full selection.
    """
    errors = (
        paired_errors(filter_trading_rows(sales), filter_valid_forecasts(forecasts))
        .groupBy("store", "promo", month_start())
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("paired_sales", "abs_error", "signed_error")
            )
        )
    )
    months = slices.aggregate_presets_by_month(
        slices.build_store_month_aggregates(sales, stores, errors), presets
    )
    months = months.withColumn(
        "mondays", F.when(F.col("is_selected"), measures.week_starts())
    )
    month = F.col("month_start")
    anchor = F.col("anchor")

    def sum_where(
        measure: ColumnOrName, condition: Column = F.col("is_selected")
    ) -> Column:
        return F.sum(F.when(condition, as_column(measure)))

    def sum_ytd_sales(end_month: Column) -> Column:
        return sum_where(
            "total_sales", month.between(F.trunc(end_month, "year"), end_month)
        )

    trailing_sales = sum_non_null(
        sum_where("own_trailing_sales", month == anchor),
        sum_where("next_trailing_sales", F.add_months(month, 1) == anchor),
    )
    avg_weekly_sales = F.try_divide(
        sum_where("total_sales"), measures.count_weeks("mondays")
    )
    promo_avg, non_promo_avg = (
        F.try_divide(
            sum_where(f"{cohort}_sales"), sum_where(bitsets.size(f"{cohort}_dates"))
        )
        for cohort in ("promo", "non_promo")
    )
    card_exprs = {
        "sales_ytd": sum_ytd_sales(anchor),
        "yoy_growth": percent_change(
            sum_ytd_sales(anchor), sum_ytd_sales(F.add_months(anchor, -12))
        ),
        "revenue_index": F.try_divide(
            avg_weekly_sales, trailing_sales / periods.TRAILING_WEEKS
        ),
        "promo_lift": percent_change(promo_avg, non_promo_avg),
        "wape": percent(sum_where("abs_error"), sum_where("paired_sales")),
        "bias": percent(sum_where("signed_error"), sum_where("paired_sales")),
    }
    per_preset = months.groupBy("preset_id").agg(
        *(expr.alias(card) for card, expr in card_exprs.items())
    )
    cards = per_preset.select(
        "preset_id", _explode_cards(**{card: F.col(card) for card in card_exprs})
    )
    return cards.withColumn("card_color", bands.status_colour("card_status"))


def store_action_list(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank the stores that traded in the latest month by revenue index, lowest first."""
    summary = measures.build_monthly_summary(
        clean_rows(sales).filter(F.col("store").isNotNull()), PER_STORE
    )
    months = stage(summary, "store-months")
    has_traded = F.col("total_sales").isNotNull()
    latest_month = months.filter(has_traded).select(F.max("month_start")).scalar()
    active_stores = (
        months.filter(F.col("month_start") >= F.add_months(latest_month, -1))
        .transform(periods.with_monthly_index, PER_STORE)
        .transform(periods.with_prior_month, PER_STORE)
        .filter((F.col("month_start") == latest_month) & has_traded)
        .join(
            dim_store(stores, compute_tiers_from_subtotals(months, "total_sales")),
            "store",
            "left",
        )
        .select(
            "store",
            "month_start",
            "tier",
            F.col("total_sales").alias("monthly_sales"),
            "revenue_index",
            "index_status",
            "mom_growth_pct",
        )
    )
    ranked = with_position(active_stores, [F.asc_nulls_last("revenue_index"), "store"])
    return ranked.select(F.col(POSITION).alias("rank_no"), *active_stores.columns)


def store_detail(sales: DataFrame, n_months: int = 12) -> DataFrame:
    """Return drill-through sales, index and lift per store for the chain's last `n_months`, including empty months."""
    first_month = F.add_months(
        month_start(date_span(filter_trading_rows(sales))[1]), 1 - n_months
    )
    # Read one extra month to cover the lookback window of the first month's index.
    recent_facts = filter_fact_rows(sales).filter(
        F.col("sales_date") >= F.add_months(first_month, -1)
    )
    measure_struct = F.struct(
        F.col("total_sales").alias("monthly_sales"),
        "revenue_index",
        "index_status",
        measures.monthly_lift().alias("promo_lift_pct"),
    )
    # Each store's map has at most `n_months` entries and needs no additional shuffle.
    store_month_maps = (
        periods.with_monthly_index(
            measures.build_monthly_summary(recent_facts, PER_STORE), PER_STORE
        )
        .filter(
            (F.col("month_start") >= first_month) & F.col("total_sales").isNotNull()
        )
        .groupBy("store")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("month_start", measure_struct))
            ).alias("page")
        )
    )
    return (
        store_month_maps.withColumn("step", F.explode(F.lit(list(range(n_months)))))
        .withColumn("month_start", F.add_months(first_month, "step"))
        .withColumn("figures", F.try_element_at("page", "month_start"))
        .select("store", "month_start", "figures.*")
    )


def _explode_cards(**card_exprs: Column) -> Column:
    """Unpivot the named expressions into rows of `card`, `card_value` and `card_status`."""
    card_structs = (
        F.struct(
            F.lit(card).alias("card"),
            value.alias("card_value"),
            _CARD_STATUS_RULES[card](value).alias("card_status"),
        )
        for card, value in card_exprs.items()
    )
    return F.inline(F.array(*card_structs))
