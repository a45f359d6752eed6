"""Tests for approximate aggregations and clustering against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import promotions, segmentation, tiers
from storelens.queries import analysis, kpis
from storelens.queries.analysis_sql import EXACT_ACTIVE_STORES, STORE_PROFILES
from tests.builders import MONDAY, day, listing, make_sale, make_dataframe, values
from tests.comparison import assert_same_rows, run_sql


def generate_large_sales(spark, n_rows, n_stores):
    row_id = F.col("id")
    return spark.range(n_rows).select(
        (row_id % n_stores).alias("store"),
        F.date_add(F.lit(MONDAY), (row_id / n_stores).cast("int") * 20).alias(
            "sales_date"
        ),
        F.pow(row_id * 7919 % 1009, 2).alias("sales_amount"),
        *(F.lit(1).alias(name) for name in ("customers", "is_open")),
    )


def assert_is_near_quantile(estimate, samples, p):
    samples = np.asarray(samples)
    assert (samples < estimate).sum() <= (p + 0.01) * len(samples) + 1
    assert (samples <= estimate).sum() >= (p - 0.01) * len(samples) - 1
    assert samples.min() <= estimate <= samples.max()


def test_approximate_tier_cutoffs_are_near_terciles(spark, messy_dir):
    large_tiers_df = tiers.compute_approximate_tiers(
        generate_large_sales(spark, 200_000, 90_000)
    )
    for result in (kpis.store_tiers_approx(spark, messy_dir), large_tiers_df):
        stores = result.toPandas()
        [(low, high)] = set(zip(stores["low_cut"], stores["high_cut"]))
        totals = stores["total_sales"]
        assert_is_near_quantile(low, totals, 1 / 3)
        assert_is_near_quantile(high, totals, 2 / 3)
        expected = np.select(
            [totals <= low, totals <= high], ["Bottom Tier", "Mid Tier"], "Top Tier"
        )
        assert list(stores["tier"]) == list(expected)


def test_monthly_lift_quartile_estimates_are_within_tolerance(spark, messy_dir):
    large_lift_df = generate_large_sales(spark, 100_000, 50_000).select(
        F.col("sales_date").alias("month_start"),
        (F.col("sales_amount") / 3000 - 70).alias("promo_lift_pct"),
    )
    for lift_df in (kpis.promo_lift(spark, messy_dir), large_lift_df):
        lift_by_month = (
            lift_df.toPandas()
            .query("-60 <= promo_lift_pct <= 250")
            .groupby("month_start")["promo_lift_pct"]
        )
        estimates = promotions.estimate_monthly_lift_quartiles(lift_df).collect()
        assert {
            row.month_start: row.n_values for row in estimates
        } == lift_by_month.size().to_dict()
        for row in estimates:
            for name, p in promotions.QUARTILES.items():
                assert_is_near_quantile(
                    row[name], lift_by_month.get_group(row.month_start), p
                )


def test_approximate_store_counts_are_exact_at_low_cardinality(spark, messy_dir):
    assert_same_rows(
        analysis.active_stores_approx(spark, messy_dir),
        run_sql(EXACT_ACTIVE_STORES, messy_dir),
    )


def test_segmentation_recovers_synthetic_store_types(spark):
    params_by_type = {
        "a": (300.0, 60, 1.0),
        "b": (4000.0, 100, 1.6),
        "d": (50_000.0, 500, 1.2),
    }
    type_by_store = dict(enumerate("abd" * 8))
    sales = []
    for store, store_type in type_by_store.items():
        base_sales, customers, lift = params_by_type[store_type]
        for n, promo in enumerate([0, 1] * 14):
            sales.append(
                make_sale(
                    (base_sales + store) * lift**promo,
                    day(n),
                    store,
                    promo=promo,
                    customers=customers,
                )
            )
    stores = make_dataframe(
        spark,
        [listing(store, store_type) for store, store_type in type_by_store.items()],
        "stores",
    )

    segments = segmentation.segment_stores(
        segmentation.store_profiles(make_dataframe(spark, sales), stores), n_segments=3
    )
    types_by_segment = defaultdict(set)
    for store, segment in values(segments, "store", "segment_no"):
        types_by_segment[segment].add(type_by_store[store])
    assert types_by_segment == {1: {"a"}, 2: {"b"}, 3: {"d"}}


def test_segmentation_is_independent_of_partitioning(spark):
    sales = generate_large_sales(spark, 20_000, 1001).withColumn(
        "promo", F.dayofmonth("sales_date") % 2
    )
    profiles = segmentation.store_profiles(sales, make_dataframe(spark, [], "stores"))
    first, second = (
        segmentation.segment_stores(profiles.repartition(n)) for n in (1, 8)
    )
    assert values(first, "store", "segment_no") == values(second, "store", "segment_no")
    assert 0 < first.first().explained_pct < 100


def test_identical_stores_share_a_single_segment(spark):
    profiles = segmentation.store_profiles(
        make_dataframe(spark, [make_sale(store=n) for n in range(9)]),
        make_dataframe(spark, [], "stores"),
    )
    assert values(segmentation.segment_stores(profiles), "segment_no") == [1] * 9


def test_segmentation_returns_one_row_per_active_store_with_segment_stats(
    spark, messy_dir
):
    result = analysis.store_segmentation(spark, messy_dir)
    profiles = run_sql(STORE_PROFILES, messy_dir)
    assert_same_rows(result.select(profiles.column_names), profiles)
    stores = result.toPandas()
    sales_by_segment = stores.groupby("segment_no")["avg_daily_sales"]
    assert list(stores["segment_stores"]) == list(sales_by_segment.transform("size"))
    assert np.allclose(
        stores["segment_avg_daily_sales"], sales_by_segment.transform("mean")
    )
