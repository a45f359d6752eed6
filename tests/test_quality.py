"""Tests for data cleaning, the readiness score and date continuity."""

from itertools import product

from pyspark.sql import functions as F

from storelens.operators import cleaning, continuity, quality
from storelens.sources.tables import create_small_dataframe
from tests.builders import NAN, day, make_sale, make_dataframe, values


def test_cleaning_keeps_null_open_flags_and_closed_days_with_zero_sales(spark):
    cases = [(None, 5.0), (0, 0.0), (0, 5.0), (1, -1.0), (1, None), (1, NAN)]
    sales = make_dataframe(
        spark, [make_sale(amount, is_open=is_open) for is_open, amount in cases]
    )
    assert values(cleaning.clean_rows(sales), "is_open", "sales_amount") == [
        (None, 5),
        (0, 0),
    ]


def test_row_is_clean_iff_rejection_reason_is_null(spark):
    cases = product([None, NAN, -1.0, 0.0, 5.0], [None, 0, 3], [None, 0, 1, 2])
    sales = make_dataframe(
        spark,
        [
            make_sale(amount, customers=customers, is_open=is_open)
            for amount, customers, is_open in cases
        ],
    )
    validation_results = sales.select(
        cleaning.is_clean(), cleaning.rejection_reason()
    ).collect()
    assert all(is_clean is (reason is None) for is_clean, reason in validation_results)


def test_duplicates_are_reported_but_not_removed(spark):
    sales = make_dataframe(
        spark,
        [make_sale()] * 3
        + [
            make_sale(None, store=None),
            make_sale(NAN, store=None),
            make_sale(1.0, store=None),
        ],
    )
    report = quality.build_quality_report(sales).first()
    assert (report.duplicate_rows, report.clean_rows) == (4, 4)
    assert values(
        continuity.duplicates(sales), "store", "duplicate_rows", "n_versions"
    ) == [(None, 2, 2), (1, 2, 1)]


def test_quality_gate_status_at_thresholds(spark):
    scores = create_small_dataframe(
        spark, [(90.0,), (89.99,), (70.0,), (69.99,), (None,)], "score double"
    )
    statuses = scores.select(quality.gate_status(F.col("score"))).collect()
    assert [status for (status,) in statuses] == [
        "GREEN",
        "AMBER",
        "AMBER",
        "RED",
        "RED",
    ]


def test_readiness_score_uses_rounded_rates(spark):
    report = quality.build_quality_report(
        make_dataframe(spark, [make_sale(promo=None)] + [make_sale()] * 31)
    ).first()
    assert (report.promo_null_pct, report.readiness_score) == (3.12, 99.48)


def test_empty_table_fails_quality_gate(spark):
    report = quality.build_quality_report(make_dataframe(spark, [])).first()
    assert (
        report.n_rows,
        report.readiness_score,
        report.gate_status,
        report.max_gap_days,
    ) == (0, None, "RED", 0)


def test_max_gap_days_uses_total_missing_days_not_longest_gap(spark):
    sales = make_dataframe(
        spark,
        [make_sale(on=day(n)) for n in range(5)]
        + [make_sale(on=day(n), store=2) for n in (0, 2, 4)],
    )
    report = quality.build_quality_report(sales).first()
    assert (report.stores_with_gaps, report.max_gap_days) == (1, 2)


def test_detects_all_date_gap_kinds(spark):
    boundary_rows = [make_sale(on=day(n), store=None) for n in (-30_000, 300)]
    store_rows = [make_sale(on=day(n)) for n in (*range(130), 131)] + [
        make_sale(on=None),
        make_sale(on=None, store=2),
    ]
    gaps = continuity.find_missing_date_runs(
        make_dataframe(spark, boundary_rows + store_rows)
    )
    assert values(gaps, "store", "gap_start", "gap_end", "gap_kind") == [
        (1, day(-30_000), day(-1), "leading"),
        (1, day(130), day(130), "inner"),
        (1, day(132), day(300), "trailing"),
        (2, day(-30_000), day(300), "whole"),
    ]
