"""Demand forecasting and evaluation queries. Each query that needs cohort models fits its own."""

from pyspark.sql import DataFrame, SparkSession

from storelens.forecasting import (
    baseline,
    cohorts,
    evaluation,
    features,
    importance,
    intervals,
    new_stores,
    planning,
    seasonal,
)
from storelens.jobs import demand
from storelens.queries.analysis import mom_volatility
from storelens.runtime.concurrency import map_concurrently
from storelens.runtime.staging import new_scratch_path, stage
from storelens.sources.tables import read_sales, read_table, read_tables


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag, rolling, calendar and store features for each trading row."""
    return features.build_forecast_features(
        *read_tables(spark, data_dir, "store_sales", "stores")
    )


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling-mean baseline forecast for each trading row."""
    return baseline.baseline_forecast(read_sales(spark, data_dir))


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WAPE, bias and MAPE for the rolling-mean baseline over the full history."""
    return baseline.baseline_accuracy(baseline_forecast(spark, data_dir))


def volatility_vs_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare growth volatility across stores with baseline forecast error for each month."""
    return baseline.volatility_vs_error(
        mom_volatility(spark, data_dir), baseline_forecast(spark, data_dir)
    )


def forecast_gain_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the WAPE of the latest planner forecasts with the baseline, per store and promotion flag."""
    return baseline.gain_over_baseline(
        baseline_forecast(spark, data_dir), read_table(spark, data_dir, "forecasts")
    )


def cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's train and test row counts and whether they meet the minimums for training."""
    return cohorts.cohort_split(forecast_features(spark, data_dir))


def cohort_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort models' test-period forecasts to the forecast table and read them back."""
    output_dir = new_scratch_path(spark, "demand")
    demand.publish(forecast_features(spark, data_dir), output_dir)
    return demand.read_forecasts(spark, output_dir).drop("issued_at")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort forecasts with 90% prediction intervals, which are wider in volatile months."""
    volatile_months = intervals.uncertain_months(mom_volatility(spark, data_dir))
    return intervals.forecast_intervals(
        _load_model_rows(spark, data_dir), volatile_months
    )


def cohort_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance on the test set for each cohort model."""
    features_df = _load_model_rows(spark, data_dir)
    return importance.permutation_importance(
        features_df, cohorts.fit_cohorts(features_df)
    )


def short_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period for stores too new for the cohort models by training on the other stores."""
    return new_stores.forecast_new_stores(
        *read_tables(spark, data_dir, "store_sales", "stores")
    )


def cohort_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort model error by number of trees to show where it plateaus."""
    features_df = _load_model_rows(spark, data_dir)
    return evaluation.learning_curve(features_df, cohorts.fit_cohorts(features_df))


def pooled_vs_cohort_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-cohort models with a single pooled model trained on both cohorts."""
    return evaluation.pooled_vs_cohort(_load_model_rows(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cohort models over three consecutive quarters, refitting at the start of each."""
    return evaluation.rolling_origin_backtest(_load_model_rows(spark, data_dir))


def store_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate week-ahead forecasts for the test period using one seasonal ARIMA model per store."""
    return seasonal.seasonal_forecast(read_sales(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare WAPE, bias and MAPE for the baseline, seasonal and cohort models on the same test days."""
    features_df = _load_model_rows(spark, data_dir)
    tasks = {
        "trees": lambda: cohorts.fit_cohorts(features_df),
        "seasonal": lambda: stage(
            store_seasonal_forecast(spark, data_dir), "seasonal-forecast"
        ),
    }
    models, seasonal_df = map_concurrently(lambda name: tasks[name](), tasks).values()
    predictions_df = cohorts.predict_cohorts(
        features_df.filter(cohorts.Split().is_test()), models
    )
    return evaluation.method_comparison(predictions_df, seasonal_df)


def planned_days_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the rolling-mean baseline forward over the planned days."""
    return planning.plan_baseline(
        *read_tables(spark, data_dir, "store_sales", "planned_days")
    )


def planned_days_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales for the planned days, falling back to the rolling mean where no model applies."""
    models = cohorts.fit_cohorts(_load_model_rows(spark, data_dir))
    forecasts_df = demand.run_plan(
        spark, data_dir, new_scratch_path(spark, "demand"), models
    )
    return forecasts_df.select(
        "plan_id", "store", "sales_date", "basis", "forecast_sales"
    )


def _load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.model_rows(forecast_features(spark, data_dir))
