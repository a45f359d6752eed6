"""Helpers for building test rows and settings and for collecting results."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from storelens.sources.tables import SCHEMAS, table_path

MONDAY = date(2024, 1, 1)
NAN = float("nan")
SALES_HEADER = "Store,Date,Sales,Customers,Open,Promo,StateHoliday"
STORE_HEADER = "Store,StoreType,Assortment,CompetitionDistance,SiteNotes"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int, start: date = MONDAY) -> date:
    return start + timedelta(days=offset)


def make_sale(amount=100.0, on=MONDAY, store=1, **overrides) -> dict:
    """Build a sales row. Defaults to an open, non-promo day loaded at 03:00 the next day."""
    defaults = {
        "customers": 10,
        "is_open": 1,
        "promo": 0,
        "loaded_at": datetime.combine(day(1, on or MONDAY), time(3)),
    }
    return {
        "store": store,
        "sales_date": on,
        "sales_amount": amount,
        **defaults,
        **overrides,
    }


def forecast(amount=100.0, on=MONDAY, store=1, **overrides) -> dict:
    defaults = {
        "promo": 0,
        "issued_at": datetime.combine(day(-7, on or MONDAY), time(9)),
    }
    return {
        "store": store,
        "sales_date": on,
        "forecast_sales": amount,
        **defaults,
        **overrides,
    }


def listing(store=1, store_type="a", **overrides) -> dict:
    return {
        "store": store,
        "store_type": store_type,
        "assortment": "a",
        "competition_distance": 500.0,
        **overrides,
    }


def make_delivered_files(*contents: str | None) -> list[dict]:
    """Build one file record per item in `contents`, with delivery times one day apart."""
    return [
        {
            "file_id": n,
            "file_name": f"{n}.csv",
            "delivered_at": datetime.combine(day(n), time(6)),
            "content": content,
        }
        for n, content in enumerate(contents, start=1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "store_sales"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given table under `folder`."""
    for table_name, rows in tables.items():
        table_dir = Path(table_path(str(folder), table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, nulls first: tuples for multiple columns, scalars for one."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in sorted_rows]
