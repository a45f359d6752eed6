"""Lookup mappings for the retail chain's categorical codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.arithmetic import ColumnOrName, as_column

# Report labels and forecasting cohort labels, keyed by promotion flag.
PROMO_LABELS = {0: "No Promo", 1: "Promo"}
COHORTS = {0: "Non-Promo", 1: "Promo"}

# Integer encodings of store formats and assortments, used by the demand models.
STORE_TYPES = {"a": 0, "b": 1, "c": 2, "d": 3}
ASSORTMENTS = {"a": 0, "b": 1, "c": 2}

# Performance tiers by rank.
TIERS = {1: "Bottom Tier", 2: "Mid Tier", 3: "Top Tier"}


def translate(code: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a code in a small mapping. Unknown codes return null."""
    code = as_column(code)
    return F.coalesce(*(F.when(code == key, value) for key, value in mapping.items()))


def when_promo(flag: int, value: ColumnOrName = "sales_amount") -> Column:
    """Return `value` where `promo` equals `flag` and null otherwise, for use in conditional aggregates."""
    return F.when(F.col("promo") == flag, as_column(value))
