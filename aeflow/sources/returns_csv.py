"""Provider return files: numbered lines, parsed into 22 text fields.

Quoted fields may contain commas (``"X, Y AND DISTRICT TRUST"``) and a doubled
quote inside stands for one quote, so counts never shift. Field text is kept
exactly; an empty field and a missing trailing field give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeflow import schemas

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_FIELDS_DDL = ", ".join(f"`{c}` string" for c in schemas.RETURN_FIELDS)
# A field in quotes, in which doubled quotes stand for one, or else all up to the next comma.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
_FIRST_FIELDS = f"^{_FIELD}(?:,{_FIELD}){{0,{len(schemas.RETURN_FIELDS) - 1}}}"


def _without_extra_fields(line: Column) -> Column:
    """A line up to its 22nd field: the parser refuses lines of very many fields."""
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    return F.when(commas < len(schemas.RETURN_FIELDS), line).otherwise(F.regexp_extract(line, _FIRST_FIELDS, 0))


def parse_return_lines(lines: DataFrame) -> DataFrame:
    """Landing rows from (file_name, line_no, line): header (line 1) and empty lines
    skipped; totals and repeated lines kept; fields after the 22nd left out."""
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    data = data.withColumn("line", _without_extra_fields(F.col("line")))
    # A generator keeps one parse per line; extracting the 22 fields from the
    # parsed struct one by one would let the optimizer run one parser per field.
    parsed = data.select("file_name", "line_no", F.inline(F.array(F.from_csv("line", _FIELDS_DDL, CSV_OPTIONS))))
    return parsed.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in schemas.RETURN_FIELDS})


def placed_lines(text: DataFrame) -> DataFrame:
    """(file_name, block_start, line) of text files being read: where each line's block begins."""
    line = F.regexp_replace("value", "\\r$", "").alias("line")
    # Names come as in an address, where only a plus stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name")
    return text.select(name, F.col("_metadata.file_block_start").alias("block_start"), line)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from :func:`placed_lines`, which come in reading order.

    Blocks of a file are read in parallel. A line's number is its place within its block,
    plus the lines of the file's earlier blocks, of which there is one row each.
    """
    place = F.row_number().over(Window.partitionBy("file_name", "block_start").orderBy("_read"))
    placed = lines.withColumn("_read", F.monotonically_increasing_id()).withColumn("_place", place)
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block_start").agg(F.count("*").alias("_lines"))
    blocks = blocks.select("file_name", "block_start", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    number = (F.col("_before") + F.col("_place")).cast("int").alias("line_no")
    return placed.join(blocks, ["file_name", "block_start"]).select("file_name", number, "line")


def read_return_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of all files of a folder; lines are numbered from 1 in each file."""
    return numbered_lines(placed_lines(spark.read.option("lineSep", "\n").text(folder)))
