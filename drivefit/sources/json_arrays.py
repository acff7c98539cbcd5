"""Tables published as JSON arrays of objects, read and written by many tasks.

A published table is one file, or a folder of files taken in name order, each
holding an array `[{...}, {...}]` of flat objects, in one line or many.  Spark
reads such a file in one task, since an array has no end that could be found
from its middle.  Here the files are read as text that is cut at every closing
brace, so each task takes its own stretch of a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The `row`-th text in the stretch of a file that starts at byte `start`.  `part` tells whether it is a whole
# object (0) or one that the stretch's end cuts: its end (2) or what stands before that (1).
CUT = "file string, start long, row long, text string, part int"
SPACE = " \t\r\n"


class MalformedJson(ValueError):
    """A file isn't one complete JSON array of objects."""


def _closes(text: str) -> Column:
    """Whether this is what stands after the last object of an array, or an empty array."""
    return F.regexp_like(text, F.lit(r"^\s*(\[\s*)?\]\s*$"))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between closing braces, and whether it has an odd number of quotation marks that aren't escaped."""
    text = spark.read.option("lineSep", "}").text(path)
    marks = F.regexp_replace("value", r'(?s)\\.|[^"\\]', "")
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        "value", (F.length(marks) % 2 == 1).alias("odd"))


def _inside_string(pieces: DataFrame, files: int, path: str) -> set[tuple[str, int]]:
    """The stretches of files that start in the middle of a string value.

    One row per stretch comes to the driver, which holds as many when it plans
    the scan.  Fails if a file doesn't end as an array does.
    """
    stretches = pieces.withColumn("row", F.monotonically_increasing_id()).groupBy("file", "start").agg(
        F.count_if("odd").alias("odd"), F.max_by(_closes("value"), "row").alias("closed")
    ).sort("file", "start").collect()
    inside, found = False, set()
    for k, stretch in enumerate(stretches):
        if inside:
            found.add((stretch["file"], stretch["start"]))
        inside ^= stretch["odd"] % 2 == 1
        if k + 1 == len(stretches) or stretches[k + 1]["file"] != stretch["file"]:
            if inside or not stretch["closed"]:
                raise MalformedJson(f"{stretch['file']}: the array isn't closed")
    if len({stretch["file"] for stretch in stretches}) < files:
        raise MalformedJson(f"{path}: a file is empty")
    return found


def _joined(inside: set[tuple[str, int]]):
    """Join pieces that were cut at a brace inside a string value."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, row, held, in_string, cut = None, 0, [], False, False
        for batch in batches:
            rows = []
            for file, start, value, odd in zip(*(column.to_pylist() for column in batch.columns)):
                if (file, start) != stretch:
                    if held:
                        rows.append((*stretch, row, "}".join(held), 1))
                    stretch, row, held = (file, start), 0, []
                    in_string = cut = stretch in inside
                held.append(value)
                in_string ^= odd
                if not in_string:
                    rows.append((file, start, row, "}".join(held), 2 if cut else 0))
                    row, held, cut = row + 1, [], False
            if rows:
                yield _batch(rows)
        if held:
            yield _batch([(*stretch, row, "}".join(held), 1)])

    return joined


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["file", "start", "row", "text", "part"])


def _across_stretches(cut: DataFrame) -> DataFrame:
    """Objects that run from one stretch of a file into the next: at most two parts a stretch."""
    before = Window.partitionBy("file").orderBy("start", "row").rowsBetween(Window.unboundedPreceding, -1)
    numbered = cut.where("part > 0").withColumn("_object", F.coalesce(F.count_if(F.col("part") == 2).over(before), F.lit(0)))
    parts = F.sort_array(F.collect_list(F.struct("start", "row", "text")))
    return numbered.groupBy("file", "_object").agg(parts.alias("_parts")).select(
        "file", F.col("_parts")[0]["start"].alias("start"), F.col("_parts")[0]["row"].alias("row"),
        F.array_join("_parts.text", "}").alias("text"))


def _object_text() -> Column:
    """The JSON object of a piece, which must follow the array's opening bracket or a comma; null for the array's end."""
    sign = F.when((F.col("start") == 0) & (F.col("row") == 0), "[").otherwise(",")
    text = F.ltrim(F.col("text"), F.lit(SPACE))
    body = F.ltrim(F.substr(text, F.lit(2)), F.lit(SPACE))
    fault = F.concat("file", F.lit(": no array of objects near "), F.substring("text", 1, 80))
    # The end is named here too, since Spark may look at the object before it leaves the end out.
    return F.when(_closes("text"), None).when(text.startswith(sign) & body.startswith("{"), F.concat(body, F.lit("}"))).otherwise(
        F.raise_error(fault))


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The objects of a published table with the columns of `schema`, and where they stand in `_src_file` and `_src_row`.

    Fields may stand in any order.  One that is absent is null; others than
    those of the schema are left out, unless they hold objects themselves,
    which the format doesn't have.  Malformed JSON fails: files that aren't an
    array right away, the text of objects when they are read.
    """
    pieces = _pieces(spark, path)
    inside = _inside_string(pieces, len(pieces.inputFiles()), path)
    cut = pieces.mapInArrow(_joined(inside), CUT)
    whole = cut.where("part = 0").drop("part")
    if inside:
        whole = whole.unionByName(_across_stretches(cut))
    objects = whole.where(~_closes("text"))
    parsed = F.from_json(_object_text(), schema, {"mode": "FAILFAST", "allowSingleQuotes": "false"})
    # An object takes more than a byte, so its place in the stretch never reaches the start of the next one.
    return objects.select(parsed.alias("_object"), F.col("file").alias("_src_file"), (F.col("start") + F.col("row")).alias("_src_row")).select(
        "_object.*", "_src_file", "_src_row")


def _in_brackets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of one array of the given objects."""
    lead = "["
    for batch in batches:
        for objects, sign in ((batch.column(0)[:1], lead), (batch.column(0)[1:], ",")):
            if len(objects):
                yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(sign, objects, "")], names=["value"])
                lead = ","
    yield pa.RecordBatch.from_arrays([pa.array(["]" if lead == "," else "[]"])], names=["value"])


def write_json_arrays(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write a table in its published form: a folder with one array per partition, in the order of the partitions.

    With `compression`, such as gzip, the files take a fraction of the space,
    and each is later read by one task.
    """
    rows.select(F.to_json(F.struct("*")).alias("value")).mapInArrow(_in_brackets, "value string").write.text(path, compression=compression)
