"""Uploaded daily reports.

Uploads arrive as report lines (one row per data line, every cell as text)
plus one row per uploaded file with the header line as sent. A line may be
delivered more than once; copies share ``(file_id, line_no)``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from centrewatch.schema import HEADER_TO_COLUMN, REPORT_HEADERS
from centrewatch.session import materialize, sized_broadcast

LINE_KEY = ("file_id", "line_no")

# Files whose first row numbers are broadcast: two numbers a file.
NUMBERS_BROADCAST_LIMIT = 1_000_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): redelivered copies collapse to one.

    Copies are identical, so keeping any one of them is exact. The shuffle is
    keyed on the line, never on the file alone, so a very large file spreads
    over many tasks.
    """
    return lines.dropDuplicates(list(LINE_KEY))


def read_reports(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Report lines under canonical column names, values as sent.

    No trimming and no type inference: '007' stays '007'. Lines of files
    without a header (zero-byte uploads) are left out; ``Remarks`` and other
    extras are dropped.
    """
    headerless = files.filter(F.col("header").isNull()).select("file_id")
    kept = distinct_lines(lines).join(headerless, "file_id", "left_anti")
    return kept.select(
        "file_id",
        "line_no",
        *[F.col(h).cast("string").alias(HEADER_TO_COLUMN[h]) for h in REPORT_HEADERS],
    )


def read_report_csv(
    spark: SparkSession,
    paths: Iterable[str],
    null_tokens: Iterable[str] = (),
) -> DataFrame:
    """Read headed CSV reports with every cell kept as text.

    Columns are matched by header name, so files may order their columns
    differently: files with the same header are read together, and the groups
    are unioned by name, with absent columns null. Quoted cells may hold line
    breaks and doubled quotes. Tokens listed in ``null_tokens`` read as null.
    ``source_file`` is the URI of the file a row came from. An empty file is
    an error, as an upload with nothing in it cannot be a report.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        columns = tuple(reader.csv(path).columns)
        if not columns:
            raise ValueError(f"The uploaded file is empty: {path}")
        by_header.setdefault(columns, []).append(path)
    if not by_header:
        raise ValueError("no report files given")
    tokens = list(null_tokens)
    frames = []
    for columns, same in by_header.items():
        cells = [F.col(f"`{c}`") for c in columns]
        if tokens:
            cells = [F.when(~cell.isin(tokens), cell).alias(c) for cell, c in zip(cells, columns)]
        schema = StructType([StructField(c, StringType()) for c in columns])
        frames.append(reader.schema(schema).csv(same).select(*cells, F.col("_metadata.file_path").alias("source_file")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, header) of every file below ``folder`` that has a line, its quotes removed."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"))
    # A large file is read in several blocks; the first line is in the first.
    first = lines.where("_start = 0").groupBy("path").agg(F.min_by("value", "_at").alias("header"))
    return first.withColumn("header", F.regexp_replace("header", "[\"\\r\ufeff]", ""))


def read_csv_uploads(spark: SparkSession, folder: str, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CSV files below ``folder`` as (files, lines), in the form of the upload tables.

    ``uploads`` names the files by ``path``; its columns and ``header`` (null
    for a file without a byte) make up files. All files are read in one job,
    however their columns are ordered: cells are first taken by position, then
    picked by the file's own header. Every cell is text as written, an empty
    one null. Quoted cells may hold commas, doubled quotes and line breaks.
    Files that ``uploads`` does not name are ignored.
    """
    files = materialize(uploads.join(_first_lines(spark, folder), "path", "left"), "csv_files")
    names = F.split("header", ",", -1)
    width = files.agg(F.max(F.size(names))).first()[0] or 1
    places = [F.array_position(names, h).cast("int").alias(f"_{h}") for h in REPORT_HEADERS]
    known = sized_broadcast(files.where("header is not null").select("path", "file_id", *places))
    reader = spark.read.option("recursiveFileLookup", True).option("header", True).option("multiLine", True)
    rows = reader.option("escape", '"').option("lineSep", "\n").schema(", ".join(f"c{i} string" for i in range(max(width, 1)))).csv(folder)
    rows = rows.select(
        F.col("_metadata.file_path").alias("path"), F.array(*rows.columns).alias("_cells"), F.monotonically_increasing_id().alias("_at"))
    # Written once, since the numbers depend on how files are dealt to tasks.
    # A file is read by one task, so its rows have consecutive numbers.
    lines = materialize(rows.join(known, "path").select("file_id", "_at", *[
        F.nullif(F.get("_cells", F.col(f"_{h}") - 1), F.lit("")).alias(h) for h in REPORT_HEADERS]), "csv_lines")
    firsts = sized_broadcast(lines.groupBy("file_id").agg(F.min("_at").alias("_first")), limit=NUMBERS_BROADCAST_LIMIT)
    return files, lines.join(firsts, "file_id").select("file_id", (F.col("_at") - F.col("_first") + 1).alias("line_no"), *REPORT_HEADERS)
