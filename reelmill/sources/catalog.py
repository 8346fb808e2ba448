"""Read the film catalog: CSV with a header and quoted fields that may contain commas, quotes and line breaks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    format_string,
    from_csv,
    get,
    size,
    transform,
    when,
)

from reelmill.functions.csv_text import (
    field_value,
    pick_fields,
    split_fields,
    split_records,
)
from reelmill.functions.expressions import constant_array, holds
from reelmill.functions.text import strip_carriage_return
from reelmill.operators.columns import quoted, require_columns, with_computed_once
from reelmill.schemas import CATALOG_COLUMNS
from reelmill.sources.split_records import CSV_RECORDS, read_records
from reelmill.sources.text_files import require_input

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _expand_to_columns(
    df: DataFrame, passthrough_col: str, values: Column
) -> DataFrame:
    columns = [
        f"picked[{index}] AS {name}" for index, name in enumerate(CATALOG_COLUMNS)
    ]
    return df.withColumn("picked", values).selectExpr(passthrough_col, *columns)


def scan_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a full catalog as strings, with a `row_no` that sorts in file order. Large files are split across tasks.

    Columns are resolved by name, and all part files must have the same header. A record with too few
    fields is padded with nulls; one with too many fails the job.
    """
    require_input(spark, path, "catalog")
    header = spark.read.csv(path, header=True, escape='"').columns
    require_columns(header, CATALOG_COLUMNS, "the catalog")
    record = strip_carriage_return(col("record"))
    is_header = transform(split_fields(record), field_value) == constant_array(header)
    header_check = holds(is_header, expr("place.file || ' has another header'"))
    is_data = when(col("is_first"), ~header_check).otherwise(True)

    schema = ", ".join(f"{quoted(name)} string" for name in [*header, "_misfit"])
    parsed_row = from_csv(
        record, schema, {**CSV_DIALECT, "columnNameOfCorruptRecord": "_misfit"}
    )
    parsed_df = with_computed_once(
        read_records(spark, path, CSV_RECORDS).filter(is_data), "row", parsed_row
    )
    corrupt_record = col("row._misfit")
    error_message = format_string(
        "a record in %s has too many fields: %s", "place.file", corrupt_record
    )
    valid_df = parsed_df.filter(
        holds(
            corrupt_record.isNull()
            | (size(split_fields(corrupt_record)) <= len(header)),
            error_message,
        )
    )
    return valid_df.selectExpr(
        "place AS row_no", *(f"row.{name}" for name in CATALOG_COLUMNS)
    )


def split_catalog_files(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse daily extracts, each using its own header, into valid rows of strings and rows to quarantine.

    A file missing a catalog column is rejected entirely (`missing_column`). A record with more
    fields than its header is rejected individually (`too_many_fields`).
    """
    header = transform(split_fields(get("records", 0)), field_value)
    positions = transform(
        constant_array(CATALOG_COLUMNS),
        lambda name: array_position("header", name).cast("int"),
    )
    parsed_df = (
        files_df.withColumn("records", split_records(col("content")))
        .withColumn("header", header)
        .withColumn("positions", positions)
        .withColumn("accepted", expr("(array_min(positions) > 0) IS TRUE"))
    )
    records_df = parsed_df.selectExpr(
        "file_name",
        "accepted",
        "positions",
        "size(header) AS width",
        "explode(if(accepted, slice(records, 2, size(records)), array(content))) AS raw_text",
    )
    fields_df = with_computed_once(
        records_df, "fields", when(col("accepted"), split_fields(col("raw_text")))
    )
    flagged_df = fields_df.withColumn(
        "reason",
        expr(
            "CASE WHEN NOT accepted THEN 'missing_column' WHEN size(fields) > width THEN 'too_many_fields' END"
        ),
    )
    valid_df = _expand_to_columns(
        flagged_df.filter("reason IS NULL"),
        "file_name",
        pick_fields(col("fields"), col("positions")),
    )
    return valid_df, flagged_df.filter("reason IS NOT NULL").select(
        "file_name", "raw_text", "reason"
    )
