"""Read raw metadata tables with their declared schemas.

Row order in an exported file is meaningful: when a token repeats, the later
row is the later export and supersedes the earlier one.  DataFrames are
unordered, so every raw read carries its file-order position as two columns,
`_src_file` (the file path) and `_src_row` (the row's index in that file).
Files are ordered by path, rows by index within a file.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drivefit.schemas import RAW_SCHEMAS
from drivefit.sources.json_arrays import read_json_arrays

POSITION_COLUMNS = ("_src_file", "_src_row")


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of a raw table under `root`: `<root>/<table>.<fmt>`, a file or a folder of parts."""
    return os.path.join(root, f"{table}.{fmt}")


def check_schema(actual: StructType, declared: StructType, table: str) -> None:
    """Fail when a declared column is missing from `actual` or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))


def check_part_files(spark: SparkSession, path: str, declared: StructType, table: str) -> None:
    """Fail when any of a table's Parquet files lacks a declared column or has it with another type.

    Spark reads the footer of each file in a task; several files are checked at a time.
    """
    files = [unquote(name) for name in spark.read.schema(declared).parquet(path).inputFiles()]
    with ThreadPoolExecutor(max_workers=16) as pool:
        for found in pool.map(lambda name: spark.read.parquet(name).schema, files):
            check_schema(found, declared, table)


def read_raw(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read one raw table with its declared columns plus the file-order position columns.

    Tables are always read with the declared schema, which spares Spark a
    schema-discovery pass.  With `strict`, the schema of every Parquet file is
    first checked against the declared one and a missing or retyped column
    fails the read (otherwise a missing column would silently read as nulls).
    Malformed JSON fails; it is read as JSON Lines or, with
    `fmt="json_array"`, as arrays of objects.
    """
    declared = schema or RAW_SCHEMAS[table]
    names = [f.name for f in declared.fields]
    if fmt == "json_array":
        return read_json_arrays(spark, path, declared)
    if fmt == "parquet":
        if strict:
            check_part_files(spark, path, declared, table)
        reader = spark.read.schema(declared).parquet(path)
        row: Column = F.col("_metadata.row_index")
    elif fmt == "json":
        reader = spark.read.schema(declared).option("mode", "FAILFAST").json(path)
        # Splits of one file get increasing partition ids in offset order, so the
        # generated id grows with the position inside a file.
        row = F.monotonically_increasing_id()
    else:
        raise ValueError(f"unsupported raw format: {fmt}")
    return reader.select(
        *[F.col(n) for n in names],
        F.col("_metadata.file_path").alias("_src_file"),
        row.alias("_src_row"),
    )


def file_order() -> list[Column]:
    """Sort expressions that put rows in file order."""
    return [F.col("_src_file").asc(), F.col("_src_row").asc()]


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(*POSITION_COLUMNS)
