"""Test that gradient-boosted tree training is consistent across block sizes and partitions."""

import uuid
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from storelens.forecasting import boosting
from storelens.forecasting.boosting import BoostingParams

NO_SAMPLING_CONFIG = BoostingParams(
    trees=4, depth=4, row_sampling=1, feature_sampling=1, min_leaf_rows=150
)
FEATURES = ["promo", "day_of_week", "week_of_year", "month_no"]


@pytest.fixture(scope="module")
def days():
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.integers(0, [2, 7, 30, 12], (2000, 4)), columns=FEATURES)
    amount = (1 + pdf["promo"]) * (50 + pdf["day_of_week"] ** 2) + pdf[
        "week_of_year"
    ] * pdf["month_no"]
    return pdf.assign(
        store=1, seq=pdf.index, sales_amount=amount + rng.normal(0, 5, len(pdf))
    )


@pytest.fixture(scope="module")
def rows(spark, days):
    return spark.createDataFrame(days).coalesce(1).cache()


def test_aggregation_across_blocks_and_tasks_includes_all_rows(rows, monkeypatch):
    params = replace(NO_SAMPLING_CONFIG, trees=3, depth=1)
    train_df = rows.select("sales_amount", *FEATURES)
    bin_edges = boosting.compute_bin_edges(train_df, params.bins)
    baseline_trees = boosting.fit_boosted_trees(train_df, bin_edges, params)
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 100)
    monkeypatch.setattr(boosting, "_SUMS_PER_TASK", 2)
    partitioned_trees = boosting.fit_boosted_trees(
        train_df.repartition(3, "promo"), bin_edges, params
    )
    assert [tree.leaf_rows.sum() for tree in partitioned_trees] == [2000] * 3
    assert np.allclose(
        *(
            [tree.leaf_values for tree in trees]
            for trees in (baseline_trees, partitioned_trees)
        )
    )
