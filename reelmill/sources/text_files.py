"""Read incoming text files as raw, unparsed rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from reelmill import files
from reelmill.errors import MissingInputError
from reelmill.operators.joins import join_lookup, measure
from reelmill.workspace import stage


def require_input(spark: SparkSession, path: str, source_name: str) -> None:
    if not files.exists(spark, path):
        raise MissingInputError(f"the {source_name} input is missing: {path}")


def as_delivered_files(text_df: DataFrame) -> DataFrame:
    """Project a batch or streaming whole-text scan to `file_name`, `delivered_on` and `content`.

    The delivery date is the yyyy-MM-dd in the file name, falling back to the file's UTC modification date.
    """
    return text_df.selectExpr(
        "_metadata.file_name AS file_name",
        """coalesce(
            try_cast(regexp_substr(_metadata.file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS date),
            date_from_unix_date(int(unix_seconds(_metadata.file_modification_time) div 86400))
        ) AS delivered_on""",
        "value AS content",
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file. Intended for daily deliveries in which each file fits in a task's memory."""
    return as_delivered_files(spark.read.text(path, wholetext=True))


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_text` with a `place` that sorts by file, then by position. Large files are split across tasks."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        """struct(
            _metadata.file_path AS file,
            _metadata.file_block_start AS block,
            monotonically_increasing_id() AS line
        ) AS place""",
        "_metadata.file_name AS file_name",
        "value AS line_text",
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name`, a 1-based `line_no` and `line_text`. Only per-block counts are sorted, never the lines.

    Files are identified by name downstream, so duplicate file names fail the job.
    """
    lines_df = stage(
        read_lines_with_position(spark, path).select(
            "place.*", "file_name", "line_text"
        )
    )
    block_stats_df = lines_df.groupBy("file_name", "block").agg(
        expr(
            "if(min(file) = max(file), count(*), raise_error('two files are named ' || file_name)) AS lines"
        ),
        F.min("line").alias("first_line"),
    )
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = zeroifnull(F.sum("lines").over(preceding_blocks)) - col("first_line")
    joined_df = join_lookup(
        lines_df,
        measure(block_stats_df.withColumn("shift", line_offset)),
        ["file_name", "block"],
    )
    return joined_df.selectExpr("file_name", "line + shift + 1 AS line_no", "line_text")
