"""Read the archived sources, each stored as a Parquet table in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill import files
from reelmill.operators.partitioning import ROW_GROUP_BYTES, repartition_small_scan
from reelmill.schemas import TABLE_SCHEMAS

# An explicit schema would fill a missing column with nulls. The catalog is prone to schema drift,
# so these tables are read with their stored schema and validated when their columns are cast.
_READ_AS_STORED = ("film_catalog", "catalog_updates")

# Tables that are far more expensive to parse than to scan, mapped to their unique keys.
_UNPARSED_TEXT = {
    "wiki_records": ["record_no"],
    "film_catalog": ["row_no"],
    "catalog_files": ["file_name"],
    "rating_lines": ["file_name", "line_no"],
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS` from a data directory."""
    return read_as_table(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_as_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files that have the schema of the named table."""
    reader = (
        spark.read
        if table_name in _READ_AS_STORED
        else spark.read.schema(TABLE_SCHEMAS[table_name])
    )
    df = reader.parquet(path)
    if table_name not in _UNPARSED_TEXT:
        return df
    return repartition_small_scan(
        df, _UNPARSED_TEXT[table_name], files.size(spark, path), ROW_GROUP_BYTES
    )
