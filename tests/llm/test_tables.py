"""Documents are repartitioned across all cores only if the file layout would leave many cores idle."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storelens.llm.tables import read_documents
from tests.llm.corpora import sort_rows
from tests.recording import get_physical_plans


@pytest.mark.parametrize("one_file", [True, False])
def test_repartitions_only_tables_with_few_files(spark, tmp_path, one_file):
    n_cores = spark.sparkContext.defaultParallelism
    table_dir = tmp_path / "documents.parquet"
    n_files = 1 if one_file else n_cores
    table_dir.mkdir()
    for index in range(n_files):
        pq.write_table(
            pa.table({"doc_id": [1, 1, None], "text": ["a", "a", None]}),
            table_dir / f"{index}.parquet",
        )
    docs = read_documents(spark, str(tmp_path))
    assert ("Exchange" in get_physical_plans([docs])) == (one_file and n_cores > 1)
    assert sort_rows(docs["doc_id", "text"]) == sort_rows(
        [(1, "a"), (1, "a"), (None, None)] * n_files
    )
