"""Read the encyclopedia scrape: JSON objects with no fixed schema, stored as JSON Lines or arrays."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, transform, when

from reelmill import files
from reelmill.functions.expressions import holds
from reelmill.functions.json_text import array_elements, object_flags, parse_record
from reelmill.operators.columns import with_computed_once
from reelmill.operators.partitioning import TEXT_SPLIT_BYTES, repartition_small_scan
from reelmill.sources.split_records import JSON_ELEMENTS, read_records
from reelmill.sources.text_files import read_lines_with_position, require_input

SCRAPE_LAYOUTS = ("lines", "array")


@cache
def _parse_record_json() -> Column:
    return parse_record(col("record_json"))


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse the keys and values of `record_json` into `rec`, which is null unless it is one complete JSON object."""
    return with_computed_once(records_df, "rec", _parse_record_json())


def explode_scrape_files(files_df: DataFrame) -> DataFrame:
    """Explode JSON array files into rows with `element_no`, `record_json` and `reason`.

    `reason` is null for an object and `not_object` for any other element. A file that is not one
    complete array produces a single row with the reason `not_array` and its entire content.
    """
    content = col("content")
    elements = col("elements")
    parsed_df = files_df.withColumn("elements", array_elements(content))
    flagged_df = parsed_df.withColumn("is_object", object_flags(content, elements))
    exploded_df = flagged_df.selectExpr(
        "file_name",
        "delivered_on",
        """posexplode(coalesce(
            arrays_zip(elements, is_object), array(struct(content AS elements, boolean(NULL) AS is_object))
        )) AS (position, element)""",
    )
    return exploded_df.selectExpr(
        "file_name",
        "delivered_on",
        "if(element.is_object IS NULL, NULL, position) AS element_no",
        "element.elements AS record_json",
        """CASE WHEN element.is_object IS NULL THEN 'not_array'
                WHEN NOT element.is_object THEN 'not_object' END AS reason""",
    )


def split_scrape_files(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split JSON array files into valid objects and the files or elements to quarantine.

    The objects are repartitioned so that records from one large file are parsed in parallel.
    """
    elements_df = explode_scrape_files(files_df)
    rejected_df = elements_df.filter("reason IS NOT NULL").withColumnRenamed(
        "record_json", "raw_text"
    )
    return (
        elements_df.filter("reason IS NULL")
        .drop("reason")
        .repartition("file_name", "element_no"),
        rejected_df,
    )


def _read_array_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array elements, validating each file by parsing every element as its own bracketed array."""
    bracketed_df = read_records(spark, path, JSON_ELEMENTS).selectExpr(
        "place",
        "is_first AND is_last AS is_alone",
        "if(is_first, '', '[') || record || if(is_last, '', ']') AS text",
    )
    parsed_df = with_computed_once(
        bracketed_df, "elements", array_elements(col("text"))
    )
    is_complete = expr("elements IS NOT NULL AND (is_alone OR size(elements) = 1)")
    valid_df = parsed_df.filter(
        holds(is_complete, expr("place.file || ' is not a complete JSON array'"))
    )
    objects = transform(
        "elements", lambda element: when(col("text").rlike(r"\A\s*\[\s*\{"), element)
    )
    return valid_df.select(
        col("place").alias("record_no"), explode(objects).alias("record_json")
    )


def scan_json_records(
    spark: SparkSession, path: str, layout: str = "lines"
) -> DataFrame:
    """Read a full scrape as `record_json` and a `record_no` that sorts in file order.

    Files contain one record per line (`lines`) or one top-level array (`array`). Large files are split
    across tasks. With the `array` layout, a file that is not a complete array fails the job.
    """
    if layout not in SCRAPE_LAYOUTS:
        raise ValueError(f"layout must be one of {SCRAPE_LAYOUTS}, not {layout!r}")
    require_input(spark, path, "scrape")
    if layout == "lines":
        records_df = read_lines_with_position(spark, path).selectExpr(
            "place AS record_no", "line_text AS record_json"
        )
    else:
        records_df = _read_array_elements(spark, path)
    return repartition_small_scan(
        records_df, ["record_no"], files.size(spark, path), TEXT_SPLIT_BYTES
    )
