"""Helpers for inspecting a job's intermediate computations, which do not appear in the result's query plan."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from storelens.runtime.session import session_settings

_ACTIONS = ("collect", "count", "isEmpty", "toArrow", "checkpoint")
_WRITE_METHODS = ("parquet", "json", "save")


@contextmanager
def computed_tables(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Yield a list that records every DataFrame written or evaluated by an action within the block."""
    recorded_dfs = []

    def make_spy(method, get_df):
        return lambda self, *args, **kwargs: recorded_dfs.append(
            get_df(self)
        ) or method(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        df_class = type(spark.range(0))
        for name in _ACTIONS:
            patch.setattr(
                df_class, name, make_spy(getattr(df_class, name), lambda df: df)
            )
        for name in _WRITE_METHODS:
            patch.setattr(
                DataFrameWriter,
                name,
                make_spy(getattr(DataFrameWriter, name), lambda writer: writer._df),
            )
        yield recorded_dfs


def get_physical_plans(dfs: Sequence[DataFrame]) -> str:
    """Return the physical plans of the DataFrames as a single string."""
    return "\n".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)


def count_input_file_rows(dfs: Sequence[DataFrame]) -> int:
    """Count the rows in the DataFrames' input Parquet files, counting each file once per DataFrame."""
    files = (unquote(urlparse(file).path) for df in dfs for file in df.inputFiles())
    return sum(
        pq.read_metadata(file).num_rows for file in files if "storelens-" not in file
    )


def rows_shuffled(df: DataFrame) -> int:
    """Re-execute a DataFrame and return the number of shuffle records written."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return _count_shuffle_records(plan)


def _count_shuffle_records(plan: JavaObject) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_records = metric.get().value() if metric.isDefined() else 0
    return node_records + sum(
        _count_shuffle_records(children.apply(i)) for i in range(children.size())
    )
