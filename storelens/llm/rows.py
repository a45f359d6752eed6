"""Helpers for building document row keys and passing input columns through operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.arithmetic import ColumnOrName, as_column

# IDs may be null or duplicated, so rows use a composite key of ID and text hash. Rows with the same
# key get the same result. Null IDs sort last.
ROW_KEY = ["row_id", "text_hash"]
ROW_KEY_SCHEMA = "row_id long, text_hash long"
_NULL_ID = 2**63 - 1
_PASSTHROUGH = "carried"


def text_bytes(text: ColumnOrName = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("binary"), F.lit(b"")).alias("text")


def row_key() -> list[Column]:
    """Build the `ROW_KEY` columns from `doc_id` and `text`."""
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID))
    return [row_id.alias("row_id"), F.xxhash64("text").alias("text_hash")]


def to_doc_id(row_id: Column) -> Column:
    """Convert a `row_id` back to its nullable `doc_id`."""
    return F.nullif(row_id, F.lit(_NULL_ID))


def carry(rows: DataFrame, *working_columns: Column) -> DataFrame:
    """Select the working columns and pack all input columns into a passthrough struct to avoid name collisions."""
    return rows.select(*working_columns, F.struct("*").alias(_PASSTHROUGH))


def carried(name: str) -> Column:
    """Return an input column from the passthrough struct created by `carry`."""
    return F.col(_PASSTHROUGH)[name]


def deduplicate_by_row_key(rows: DataFrame) -> DataFrame:
    """Deduplicate on `ROW_KEY`, keeping the row whose passthrough struct sorts first as JSON."""
    return rows.groupBy(*ROW_KEY).agg(
        F.min_by(_PASSTHROUGH, F.to_json(_PASSTHROUGH)).alias(_PASSTHROUGH)
    )


def restore_input_columns(rows: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Unpack the passthrough struct and append the result columns, which replace input columns of the same name."""
    results = {name: F.col(name) for name in names} | results
    replaced = [
        name
        for name in rows.schema[_PASSTHROUGH].dataType.names
        if name.lower() in results
    ]
    passthrough = (
        F.col(_PASSTHROUGH).dropFields(*replaced) if replaced else F.col(_PASSTHROUGH)
    )
    # Compute results before unpacking the struct; otherwise a name in a lambda could resolve to an input column.
    computed = rows.select(
        passthrough.alias(_PASSTHROUGH),
        *(result.alias(name) for name, result in results.items()),
    )
    return computed.select(f"{_PASSTHROUGH}.*", *results)
