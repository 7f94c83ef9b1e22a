"""Export DataFrames as sorted CSV files for downstream tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.dataset import Dataset
from furrow.functions.cells import column
from furrow.operators.ordering import nulls_last, add_row_numbers
from furrow.session import scratch_folder
from furrow.sources.csv_files import parse_records, read_records, write_csv
from furrow.sources.files import VersionStore


def export_csv(df: DataFrame, sort_keys: Sequence[str], output: str) -> str:
    """Write ``df`` as a new export version under ``output`` and return its path.

    Reading the files in name order yields rows sorted by ``sort_keys``, nulls last.
    """
    with VersionStore(df.sparkSession, output).draft("export") as version:
        write_csv(df.orderBy(*nulls_last(sort_keys)), version.path)
    return version.path


def read_export(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Read the latest export exactly as it was written, adding a 1-based ``record_no``."""
    latest_version = next(VersionStore(spark, output).published())
    records_df = parse_records(
        read_records(spark, [latest_version.path]), schema.names, keep_empty_text=True
    )
    typed_columns = [
        column(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    sort_keys = ["path", "line_no"]
    numbered_df = add_row_numbers(
        records_df.select(*sort_keys, *typed_columns), "record_no", sort_keys
    )
    return numbered_df.select("record_no", *map(column, schema.names))


def export_sorted_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export a dataset's visited farms sorted by farmer and farm code, and read the files back."""
    sort_keys = ["farmer_doc", "farm_code", "file_name", "row_no"]
    visits_df = Dataset(spark, folder).visits.select(*sort_keys, "farm_name", "remarks")
    output = scratch_folder(spark, "export")
    export_csv(visits_df, sort_keys, output)
    return read_export(spark, output, visits_df.schema)
