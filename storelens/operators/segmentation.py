"""Cluster stores by trading behaviour to get fairer peer groups than size or format alone."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.arithmetic import percent, percent_change
from storelens.functions.codes import ASSORTMENTS, STORE_TYPES, translate, when_promo
from storelens.functions.dates import SATURDAY
from storelens.operators.cleaning import filter_trading_rows
from storelens.runtime.concurrency import map_concurrently
from storelens.runtime.staging import checkpoint, stage

BEHAVIOUR_FEATURES = (
    "avg_daily_sales",
    "sales_per_customer",
    "promo_lift_pct",
    "weekend_share_pct",
    "variation_pct",
)

# Clip z-scores so that a single outlier store does not get its own cluster.
_MAX_Z_SCORE = 3.0
# Rounding removes floating-point noise that depends on summation order.
_Z_SCORE_DECIMALS = 6
_NUM_INITIALIZATIONS = 5
_STORES_PER_TASK = 100_000


def store_profiles(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each trading store's type, assortment and `BEHAVIOUR_FEATURES`."""
    amount = F.col("sales_amount")
    weekend_sales = F.sum(
        F.when(F.weekday("sales_date") >= SATURDAY, amount).otherwise(0)
    )
    features = (
        filter_trading_rows(sales)
        .groupBy("store")
        .agg(
            F.avg(amount).alias("avg_daily_sales"),
            F.try_divide(F.sum(amount), F.sum("customers")).alias("sales_per_customer"),
            percent_change(F.avg(when_promo(1)), F.avg(when_promo(0))).alias(
                "promo_lift_pct"
            ),
            percent(weekend_sales, F.sum(amount)).alias("weekend_share_pct"),
            percent(F.stddev_samp(amount), F.avg(amount)).alias("variation_pct"),
        )
    )
    attributes = [
        F.upper(F.trim(name)).alias(name) for name in ("store_type", "assortment")
    ]
    return features.join(stores, "store", "left").select(
        "store", *attributes, *BEHAVIOUR_FEATURES
    )


def segment_stores(
    profiles: DataFrame, n_segments: int = 6, seed: int = 42
) -> DataFrame:
    """Cluster `store_profiles` with k-means and compare each store with its segment mean.

    Segments are numbered from 1 by ascending store size. Null behaviour features are imputed with the mean.
    `explained_pct` is the share of total variance explained by the segments and is the same on every row.
    """
    profiles = stage(profiles, "store-profiles")
    segmented = _with_segment(profiles, n_segments, seed)
    # At most `n_segments` rows, so safe to broadcast.
    segment_stats = segmented.groupBy("segment_no").agg(
        F.count("*").alias("segment_stores"),
        F.avg("avg_daily_sales").alias("segment_avg_daily_sales"),
        F.avg("sales_per_customer").alias("segment_sales_per_customer"),
    )
    vs_segment_pct = percent_change("avg_daily_sales", "segment_avg_daily_sales").alias(
        "vs_segment_pct"
    )
    joined = segmented.join(F.broadcast(segment_stats), "segment_no")
    return joined.select(
        *profiles.columns, *segment_stats.columns, vs_segment_pct, "explained_pct"
    )


def _with_segment(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.limit(0).withColumns(
            {"segment_no": F.lit(1), "explained_pct": F.lit(0.0)}
        )
    features = {**_z_scores(profiles), **_one_hot_store_attributes()}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the stores.
    partitioned = profiles.repartition(
        ceil(profiles.count() / _STORES_PER_TASK), "store"
    ).sortWithinPartitions("store")
    training_df = checkpoint(assembler.transform(partitioned.withColumns(features)))
    # The default solver fails if there are fewer distinct stores than segments.
    estimators = [
        KMeans(k=n_segments, seed=seed + i, solver="row")
        for i in range(_NUM_INITIALIZATIONS)
    ]
    models = map_concurrently(
        lambda i: estimators[i].fit(training_df), range(_NUM_INITIALIZATIONS)
    )
    model = min(
        models.values(),
        key=lambda candidate: round(candidate.summary.trainingCost, _Z_SCORE_DECIMALS),
    )
    total_sum_squares = training_df.agg(
        F.count("*") * sum(F.var_pop(name) for name in features)
    ).first()[0]
    explained_pct = (
        100 * (1 - model.summary.trainingCost / total_sum_squares)
        if total_sum_squares
        else 100.0
    )
    centroids = model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment_by_cluster = {
        cluster: segment_no
        for segment_no, cluster in enumerate(sorted_clusters, start=1)
    }
    segment = translate("prediction", segment_by_cluster).alias("segment_no")
    return model.transform(training_df).select(
        *profiles.columns, segment, F.lit(explained_pct).alias("explained_pct")
    )


def _z_scores(profiles: DataFrame) -> dict[str, Column]:
    """Return a clipped z-score for each behaviour feature. `avg_daily_sales` is log-transformed first."""
    features = {name: F.col(name) for name in BEHAVIOUR_FEATURES} | {
        "avg_daily_sales": F.log1p("avg_daily_sales")
    }
    moments = profiles.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in features.values())
    ).first()
    scores = {}
    for (name, value), (mean, stddev) in zip(features.items(), moments, strict=True):
        score = F.round(
            F.coalesce(F.try_divide(value - mean, F.lit(stddev)), F.lit(0.0)),
            _Z_SCORE_DECIMALS,
        )
        scores[f"{name}_score"] = F.greatest(
            F.least(score, F.lit(_MAX_Z_SCORE)), F.lit(-_MAX_Z_SCORE)
        )
    return scores


def _one_hot_store_attributes() -> dict[str, Column]:
    return {
        f"{attribute}_{code}": F.col(attribute).eqNullSafe(code.upper()).cast("double")
        for attribute, codes in {
            "store_type": STORE_TYPES,
            "assortment": ASSORTMENTS,
        }.items()
        for code in codes
    }
