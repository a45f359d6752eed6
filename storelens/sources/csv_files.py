"""Parse CSV files with differing column layouts into typed rows.

Spark's CSV reader applies one column order to all files and does not number lines. Here each file is
parsed using its own header, and every row keeps its file ID and line number so bad records can be traced.
Bad input never fails the read: a line with the wrong number of fields is flagged `is_malformed`, and
a value that cannot be cast to its type becomes null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.runtime.staging import materialize_lookup, stage


class CsvField(NamedTuple):
    """Mapping from an exact CSV header to its output column name and data type."""

    header: str
    name: str
    data_type: str


SALES_FIELDS = (
    CsvField("Store", "store", "bigint"),
    CsvField("Date", "sales_date", "date"),
    CsvField("Sales", "sales_amount", "double"),
    CsvField("Customers", "customers", "bigint"),
    CsvField("Open", "is_open", "int"),
    CsvField("Promo", "promo", "int"),
    CsvField("StateHoliday", "state_holiday", "string"),
)

STORE_FIELDS = (
    CsvField("Store", "store", "bigint"),
    CsvField("StoreType", "store_type", "string"),
    CsvField("Assortment", "assortment", "string"),
    CsvField("CompetitionDistance", "competition_distance", "double"),
    CsvField("SiteNotes", "site_notes", "string"),
)

EXTRAS_COLUMN = "extras"

# Placeholders that upstream sources use for missing values.
MISSING_VALUES = ("", "NA", "NaN", "n/a", "null")

_LINES_PER_CHUNK = 2000
_BOM_PATTERN = "^\N{BYTE ORDER MARK}"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"^-?[0-9]+(\.0+)?\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on long quoted fields.
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def read_deliveries(
    files: DataFrame, fields: Sequence[CsvField], keep_extras: bool = False
) -> DataFrame:
    """Parse typed rows from a table or stream that holds each delivered file's text in `content`.

    Returns `file_id`, `line_no`, the fields, `is_malformed`, and the delivery time as `loaded_at`. With
    `keep_extras`, the `extras` map holds the string values of undeclared columns, keyed by header.
    """
    files = files.select(
        "file_id", "delivered_at", F.split("content", "\r?\n").alias("lines")
    )
    chunk_starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(_LINES_PER_CHUNK))
    chunk_array = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, _LINES_PER_CHUNK)
    )
    chunks = files.withColumn(
        "layout", _parse_header_layout(F.col("lines")[0], fields, keep_extras)
    ).select(
        "file_id",
        "delivered_at",
        "layout",
        F.posexplode(chunk_array).alias("chunk_no", "lines"),
    )
    lines = _repartition_if_needed(chunks).select(
        "*", F.posexplode("lines").alias("offset", "line")
    )
    line_no = F.col("chunk_no").cast("long") * _LINES_PER_CHUNK + F.col("offset") + 1
    return _parse_rows(lines.withColumn("line_no", line_no), fields)


def read_folder(
    spark: SparkSession,
    path: str,
    fields: Sequence[CsvField],
    keep_extras: bool = False,
) -> DataFrame:
    """Read a CSV file, or all files under a folder, with the same output schema as `read_deliveries`.

    `file_id` is a hash of the file's path, and `loaded_at` its modification time. Large files are read in splits.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    # IDs are consecutive within a split. Splits depend on the executor count, so materialize to keep them stable.
    lines = stage(lines, "csv-lines")
    file_window = Window.partitionBy("file_path").orderBy("split")
    line_offset = F.sum("n_lines").over(file_window) - F.col("n_lines")
    splits = (
        lines.groupBy("file_path", "split")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_id").alias("first_id"),
            F.min_by("line", "line_id").alias("first_line"),
        )
        .select(
            "file_path",
            "split",
            (line_offset + 1 - F.col("first_id")).alias("id_to_number"),
            F.first("first_line").over(file_window).alias("header"),
        )
        .withColumn(
            "layout", _parse_header_layout(F.col("header"), fields, keep_extras)
        )
        .drop("header")
    )
    numbered_lines = lines.join(
        materialize_lookup(splits, "csv-splits"), ["file_path", "split"]
    ).withColumns(
        {
            "file_id": F.xxhash64("file_path"),
            "line_no": F.col("line_id") + F.col("id_to_number"),
        }
    )
    return _parse_rows(numbered_lines, fields)


def _repartition_if_needed(chunks: DataFrame) -> DataFrame:
    """Repartition if there are fewer input files than cores, which is assumed for streaming micro-batches."""
    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    if not chunks.isStreaming and len(chunks.inputFiles()) >= parallelism:
        return chunks
    return chunks.repartition(parallelism, "file_id", "chunk_no")


def _parse_header_layout(
    header: Column, fields: Sequence[CsvField], keep_extras: bool
) -> Column:
    """Return a struct of the column count, each field's 1-based position (0 if absent), and optionally the extras."""
    names = _split_csv_line(F.regexp_replace(header, _BOM_PATTERN, ""))
    positions = [
        F.array_position(names, field.header).cast("int").alias(field.name)
        for field in fields
    ]
    if keep_extras:
        extra_names = F.array_except(
            names, F.lit(["", *(field.header for field in fields)])
        )
        extra_positions = F.transform(
            extra_names, lambda name: F.array_position(names, name).cast("int")
        )
        positions.append(
            F.map_from_arrays(extra_names, extra_positions).alias(EXTRAS_COLUMN)
        )
    return F.struct(F.size(names).alias("width"), *positions)


def _parse_rows(lines: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    data_lines = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    tokenized_df = data_lines.withColumn("cells", _split_csv_line(F.col("line")))
    flagged_df = tokenized_df.withColumn(
        "is_malformed", F.size("cells") != F.col("layout.width")
    )

    def get_cell(position: Column) -> Column:
        return F.when(~F.col("is_malformed"), F.trim(F.get("cells", position - 1)))

    extras = []
    if EXTRAS_COLUMN in lines.schema["layout"].dataType.names:
        extras = [
            F.transform_values(
                F.col("layout")[EXTRAS_COLUMN],
                lambda _, position: _strict_cast(get_cell(position), "string"),
            ).alias(EXTRAS_COLUMN)
        ]
    return flagged_df.withColumns(
        {field.name: get_cell(F.col("layout")[field.name]) for field in fields}
    ).select(
        "file_id",
        "line_no",
        *(
            _strict_cast(F.col(field.name), field.data_type).alias(field.name)
            for field in fields
        ),
        "is_malformed",
        F.col("delivered_at").alias("loaded_at"),
        *extras,
    )


def _split_csv_line(line: Column) -> Column:
    """Split a line into unquoted cells. Per-field unquoting would generate a JVM method too large to compile."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    inner_text = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        cell
    )


def _strict_cast(text: Column, data_type: str) -> Column:
    """Cast well-formed values and return null otherwise. A plain cast would also accept '1e3', '+7' or '2015-1'."""
    if data_type == "string":
        return F.when(~text.isin(*MISSING_VALUES), text)
    if data_type == "date":
        return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    if data_type == "double":
        number = text.try_cast("double")
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )
