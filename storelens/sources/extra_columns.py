"""Pass undeclared CSV columns through as strings.

Headers can contain arbitrary names, including ones that differ only in case. Each column therefore gets a
unique, sanitized name, with its original header and source stored in column metadata, which Parquet preserves.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.names import make_unique_name
from storelens.sources.csv_files import EXTRAS_COLUMN

MAX_EXTRA_COLUMNS = 2000

_EXTRA_VALUE_SCHEMA = (
    "struct<extra_source: string, extra_name: string, extra_value: string>"
)


def pivot_extras(df: DataFrame, source: str) -> DataFrame:
    """Replace the `extras` map with one `<source>_<header>` column per header, null where a file lacks it."""
    headers = (
        df.select(F.explode(F.map_keys(EXTRAS_COLUMN)))
        .distinct()
        .limit(MAX_EXTRA_COLUMNS + 1)
        .collect()
    )
    if len(headers) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the {source} files have more than {MAX_EXTRA_COLUMNS} extra columns; are headers missing?"
        )
    columns = {}
    for (header,) in sorted(headers):
        name = make_unique_name(
            f"{source}_{re.sub('[^0-9A-Za-z]+', '_', header)}", [*df.columns, *columns]
        )
        columns[name] = F.col(EXTRAS_COLUMN)[header].alias(
            name, metadata={"extra_source": source, "extra_name": header}
        )
    return df.select("*", *columns.values()).drop(EXTRAS_COLUMN)


def unpivot_extras(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per non-null extra value, keeping `id_columns`. Rows with none appear once with nulls."""
    values = [
        F.struct(
            F.lit(field.metadata["extra_source"]),
            F.lit(field.metadata["extra_name"]),
            field.name,
        )
        for field in df.schema
        if "extra_name" in field.metadata
    ]
    extras = F.array(*(value.cast(_EXTRA_VALUE_SCHEMA) for value in values)).cast(
        f"array<{_EXTRA_VALUE_SCHEMA}>"
    )
    return df.select(
        *id_columns,
        F.inline_outer(
            F.filter(extras, lambda extra: extra["extra_value"].isNotNull())
        ),
    )
