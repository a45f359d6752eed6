"""Tests for batch job outputs and rerun behaviour."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from storelens import cli
from storelens.jobs import exploration, gate, kpis, load, refresh, star_schema
from storelens.operators import star
from storelens.operators.cleaning import with_store_attributes
from storelens.queries import analysis, kpis_sql, quality
from storelens.sources.tables import read_sales, table_path
from tests.builders import (
    SALES_HEADER,
    STORE_HEADER,
    make_arrow_table,
    day,
    listing,
    make_sale,
    make_dataframe,
    values,
    write_data_folder,
)
from tests.comparison import assert_same_rows, run_sql


def write_csv_folder(folder, *sales_lines):
    """Write synthetic sales and store CSV files, with a duplicate key for store 2."""
    files = {
        "sales_files": [SALES_HEADER, *sales_lines],
        "store_files": [STORE_HEADER, "2,a,a,10,", "2,b,a,10,"],
    }
    for name, lines in files.items():
        (folder / name).mkdir(parents=True, exist_ok=True)
        (folder / name / "north.csv").write_text("\n".join(lines))
    return str(folder)


def fail(*_):
    raise RuntimeError("power cut")


def list_data_files(folder):
    """Return the sorted part file names under a folder.

    Spark generates new file names on every write, so unchanged names mean the dataset was not rewritten.
    """
    return sorted(path.name for path in folder.rglob("part-*"))


def test_quality_gate_writes_nested_report_and_is_idempotent(spark, tmp_path):
    source = write_csv_folder(
        tmp_path / "in",
        "1,2024-01-01,5,1,1,0,0",
        "2,2024-01-03,7,1,1,0,0",
        "1,2024-01-02,-1,1,1,0,0",
    )
    output = tmp_path / "out"
    first_result = gate.run(spark, source, str(output)).collect()
    assert gate.run(spark, source, str(output)).collect() == first_result

    [report_file] = (output / gate.REPORT).glob("part-*")
    report = json.loads(report_file.read_text())
    assert report["shape"] == {"n_rows": 4, "n_columns": 12, "clean_rows": 3}
    assert report["integrity"] == {
        "duplicate_rows": 1,
        "negative_rows": 1,
        "closed_sales_rows": 0,
    }
    assert report["date_continuity"] == {"stores_with_gaps": 2, "max_gap_days": 2}
    assert values(gate.read_clean_table(spark, str(output)), "store", "store_type") == [
        (1, None),
        (2, "a"),
        (2, "b"),
    ]


def test_clean_table_preserves_extra_columns(spark, tmp_path):
    sales = make_dataframe(spark, [make_sale(), make_sale(-1.0)]).withColumn(
        "till", F.lit(" Nr. 4 ")
    )
    assert values(
        gate.publish_clean_table(sales, str(tmp_path), partition_by=["year_no"]), "till"
    ) == [" Nr. 4 "]
    assert (tmp_path / gate.CLEAN / "year_no=2024").is_dir()


def test_clean_table_merges_schemas_and_prefixes_conflicting_store_columns(
    spark, tmp_path
):
    folder = write_data_folder(tmp_path, store_sales=[make_sale()], stores=[])
    for name, row, note in [
        ("store_sales", make_sale(), "of the day"),
        ("stores", listing(), "of the store"),
    ]:
        evolved_table = make_arrow_table(name, [row]).append_column("note", [[note]])
        pq.write_table(evolved_table, f"{table_path(folder, name)}/9.parquet")
    expected = [(None, "of the store"), ("of the day", "of the store")]
    assert (
        values(quality.clean_sales_table(spark, folder), "note", "store_note")
        == expected
    )


def test_every_row_is_routed_exactly_once(spark, tmp_path, messy_dir):
    sales = read_sales(spark, messy_dir)
    route_counts = gate.publish_routing(sales, str(tmp_path))
    routed_df = spark.read.parquet(str(tmp_path / gate.ROUTED))
    expected = values(
        route_counts.groupBy("route").agg(F.sum("n_rows").alias("count")),
        "route",
        "count",
    )
    assert [route for route, _ in expected] == ["block", "pass", "review"]
    assert values(routed_df.groupBy("route").count(), "route", "count") == expected
    assert_same_rows(routed_df.drop("route"), sales)


def test_exploration_skips_store_type_analysis_when_column_is_missing(
    spark, tmp_path, messy_dir
):
    folder = str(tmp_path)
    gate.publish_clean_table(read_sales(spark, messy_dir), folder)
    kpis.publish(spark, folder, folder)
    assert_same_rows(
        spark.read.parquet(f"{folder}/mom_growth"),
        run_sql(kpis_sql.MOM_GROWTH, messy_dir),
    )
    findings = exploration.run(spark, folder, folder).first()
    assert findings.top_store_type is None and findings.top_index_store is not None
    assert (
        list_data_files(tmp_path / "index_heatmap")
        and not (tmp_path / "revenue_by_store_type").exists()
    )


def test_star_schema_views_are_queryable_with_sql(spark, tmp_path):
    source = write_data_folder(
        tmp_path / "in",
        store_sales=[make_sale(promo=1)],
        stores=[listing()],
        forecasts=[],
    )
    star_schema.run(spark, source, str(tmp_path / "out"))
    star_schema.register_views(spark, str(tmp_path / "out"))
    result = spark.sql(
        """
        SELECT tier, promo_label, month_name FROM fact_sales
        JOIN dim_store USING (store) JOIN dim_promo USING (promo) JOIN dim_date ON sales_date = calendar_date"""
    )
    assert result.collect() == [("Bottom Tier", "Promo", "Jan")]


def test_star_schema_rejects_duplicate_dimension_key(spark, tmp_path):
    source = write_data_folder(
        tmp_path / "in", store_sales=[make_sale()], stores=[listing()] * 2, forecasts=[]
    )
    with pytest.raises(ValueError, match="dim_store has 2 rows for store 1"):
        star_schema.run(spark, source, str(tmp_path / "out"))


def test_failed_quality_gate_blocks_refresh_until_input_is_fixed(spark, tmp_path):
    source = write_csv_folder(tmp_path / "in", "1,2024-01-01,5,1,1,0,0", "broken")
    output = tmp_path / "out"
    assert (
        cli.main(["refresh", "--input", source, "--output", str(output)])
        == cli.EXIT_QUALITY_GATE_FAILED
    )
    assert sorted(path.name for path in output.iterdir()) == [
        "clean",
        "dq_report",
        "receipts",
        "store_list",
    ]
    assert (
        cli.main(["star", "--input", str(output), "--output", str(tmp_path / "star")])
        == cli.EXIT_QUALITY_GATE_FAILED
    )
    assert not (tmp_path / "star").exists()
    manifest = refresh.run(spark, source, str(output))
    assert values(manifest, "dataset", "n_rows", "gate_status") == [
        ("clean", 1, "RED"),
        ("dq_report", 1, "RED"),
    ]

    write_csv_folder(tmp_path / "in", "1,2024-01-01,5,1,1,0,0")
    assert (
        values(refresh.run(spark, source, str(output)), "gate_status") == ["GREEN"] * 14
    )


def test_stale_completion_marker_does_not_skip_partially_overwritten_stage(
    spark, tmp_path, monkeypatch
):
    first_source = write_csv_folder(tmp_path / "a", "broken")
    second_source = write_csv_folder(tmp_path / "b", "1,2024-01-01,5,1,1,0,0")
    output = str(tmp_path / "out")
    refresh.run(spark, first_source, output)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(gate, "publish_report", fail)
        refresh.run(spark, second_source, output)
    refresh.run(spark, first_source, output)
    assert gate.read_clean_table(spark, output).isEmpty()


def test_load_output_is_queryable_and_never_overwritten(spark, tmp_path):
    source = write_csv_folder(tmp_path / "in", "2,2024-01-01,5,1,1,0,0", "broken")
    output = str(tmp_path / "out")
    assert load.run(spark, source, output).first().n_rows == 1
    assert values(
        analysis.revenue_by_store_type(spark, output), "store_type", "total_revenue"
    ) == [("B", 5)]
    with pytest.raises(AnalysisException, match="already exists"):
        load.run(spark, source, output)


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["query", "customer_conversion"], "12.3"),
        (["stream", "routing"], "pass"),
        (["merge", "store_days", "--load-id", "2024-01-02"], "123.0"),
    ],
)
def test_cli_commands_write_and_print_results(spark, tmp_path, capsys, command, shown):
    source = write_data_folder(tmp_path / "in", store_sales=[make_sale(123.0)])
    assert (
        cli.main([*command, "--input", source, "--output", str(tmp_path / "out")]) == 0
    )
    assert shown in capsys.readouterr().out
    assert (tmp_path / "out" / command[1]).is_dir()
