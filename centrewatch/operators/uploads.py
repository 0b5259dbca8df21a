"""Checks and profiles of uploaded report files, before anything is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrewatch.functions.cleaning import parse_report_date, with_numeric_parts
from centrewatch.schema import ANALYSIS_HEADERS, CRITICAL_HEADERS, REPORT_HEADERS
from centrewatch.sources.reports import distinct_lines

MSG_READ_ERROR = "Read error"
MSG_MISSING = "Missing columns: "
MSG_NULLS = "Column '{}' contains null values"
MSG_BAD_DATE = "Date column format invalid. Use YYYY-MM-DD"
MSG_VALID = "Validation passed"



def _required() -> F.Column:
    return F.array(*[F.lit(h) for h in REPORT_HEADERS])


def _analysis() -> F.Column:
    return F.array(*[F.lit(h) for h in ANALYSIS_HEADERS])


def _header_names() -> F.Column:
    return F.split(F.col("header"), ",", -1)


def missing_headers(files: DataFrame) -> DataFrame:
    """Per file with a header: required names it lacks, extra names, analysis readiness.

    Matching is exact (case and spaces count). ``missing`` follows the
    required order, ``extra`` the header's own order.
    """
    named = files.filter(F.col("header").isNotNull()).select("file_id", _header_names().alias("_names"))
    return named.select(
        "file_id",
        F.filter(_required(), lambda h: ~F.array_contains(F.col("_names"), h)).alias("missing"),
        F.filter(F.col("_names"), lambda h: ~F.array_contains(_required(), h)).alias("extra"),
        (F.size(F.filter(_analysis(), lambda h: ~F.array_contains(F.col("_names"), h))) == 0).alias("analysis_ok"),
    )


def _bad_date(c: str = "Date") -> F.Column:
    return F.col(c).isNotNull() & parse_report_date(F.col(c)).isNull()


def file_line_checks(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Per file: distinct lines, lines with a valid date, and the "any cell fails" flags.

    Copies of a line are identical, so the lines are first reduced to one row
    per (file_id, line_no) with a shuffle keyed on the line, which spreads a
    very large file over many tasks; the per-file aggregation then combines
    map-side. ``distinct`` says the lines are already one per
    (file_id, line_no), which skips the first step.
    """
    flags = line_flags()
    per_line = lines.select(
        "file_id",
        "line_no",
        parse_report_date(F.col("Date")).isNotNull().alias("_dated"),
        *[c.alias(f"_{k}") for k, c in flags.items()],
    )
    if not distinct:
        per_line = per_line.groupBy("file_id", "line_no").agg(
            F.max("_dated").alias("_dated"), *[F.max(f"_{k}").alias(f"_{k}") for k in flags]
        )
    return per_line.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.count_if("_dated").alias("dated_lines"),
        F.max(F.when(F.col("_dated"), F.col("line_no"))).alias("last_dated_line"),
        *[F.max(f"_{k}").alias(f"_{k}") for k in flags],
    )


def verdict_message(header: F.Column, flags: dict[str, F.Column]) -> F.Column:
    """First failing reason of the upload check, or the pass message.

    ``flags`` maps "null_OperatorID", "null_Date", "null_State" and
    "bad_date" to boolean columns (null reads as false).
    """
    names = F.split(header, ",", -1)
    missing = F.filter(_required(), lambda h: ~F.array_contains(names, h))
    message = (
        F.when(header.isNull(), F.lit(MSG_READ_ERROR))
        .when(F.size(missing) > 0, F.concat(F.lit(MSG_MISSING), F.array_join(missing, ", ")))
    )
    for h in CRITICAL_HEADERS:
        message = message.when(F.coalesce(flags[f"null_{h}"], F.lit(False)), F.lit(MSG_NULLS.format(h)))
    return message.when(F.coalesce(flags["bad_date"], F.lit(False)), F.lit(MSG_BAD_DATE)).otherwise(F.lit(MSG_VALID))


def line_flags() -> dict[str, F.Column]:
    """Per-line versions of the upload check's cell tests."""
    flags = {f"null_{h}": F.col(h).isNull() for h in CRITICAL_HEADERS}
    flags["bad_date"] = _bad_date()
    return flags


def validate_files(files: DataFrame, lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Pass or fail per uploaded file, with the first failing reason.

    Order of checks: no header (zero-byte file); required names absent from
    the header; a null cell in OperatorID, then Date, then State; a Date cell
    in no accepted format. Postal codes and counts are not checked. A
    header-only file passes. Also returns the file's distinct lines, those
    with a valid date and the largest line number of these; ``distinct`` says
    the lines are already one per (file_id, line_no).
    """
    checks = file_line_checks(lines, distinct)
    j = files.select("file_id", "header").join(checks, "file_id", "left")
    message = verdict_message(F.col("header"), {k: F.col(f"_{k}") for k in line_flags()})
    zero = F.lit(0).cast("bigint")
    return j.select(
        "file_id",
        (message == F.lit(MSG_VALID)).alias("is_valid"),
        message.alias("message"),
        F.coalesce(F.col("lines"), zero).alias("lines"),
        F.coalesce(F.col("dated_lines"), zero).alias("dated_lines"),
        "last_dated_line",
    )


def upload_profile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload, before cleaning: lines, distinct operators, date text range.

    Dates compare as text in binary order, exactly as sent. Each figure first
    reduces the lines by a hash aggregation of its own, so that no task sorts
    lines: 64 neighbouring line numbers become the bits of one long, and
    operators and dates one row per file and text.
    """
    bit = F.expr("shiftleft(1L, cast(line_no & 63 as int))")
    counted = lines.groupBy("file_id", F.shiftright("line_no", 6).alias("_block")).agg(F.bit_or(bit).alias("_bits"))
    rows = counted.groupBy("file_id").agg(F.sum(F.bit_count("_bits")).alias("rows"))
    named = lines.where(F.col("OperatorID").isNotNull()).select("file_id", "OperatorID").distinct()
    operators = named.groupBy("file_id").agg(F.count("*").alias("operators"))
    dates = lines.where(F.col("Date").isNotNull()).select("file_id", "Date").distinct().groupBy("file_id").agg(
        F.min("Date").alias("min_date"), F.max("Date").alias("max_date"))
    found = files.select("file_id").join(rows, "file_id", "left").join(operators, "file_id", "left").join(dates, "file_id", "left")
    return found.select(
        "file_id",
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("operators", F.lit(0).cast("bigint")).alias("operators"),
        "min_date",
        "max_date",
    )


def preview_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first n distinct lines of each file, in file order, as sent.

    ``dense_rank`` over line numbers keeps every copy of the first n lines;
    Spark inserts a partial group limit before the shuffle, so each task sends
    at most n line numbers per file however large the file is. Copies are
    then collapsed.
    """
    w = Window.partitionBy("file_id").orderBy("line_no")
    first = lines.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n).drop("_r")
    return distinct_lines(first).select(
        "file_id", "line_no", *REPORT_HEADERS, "Remarks"
    )


QUALITY_NUMERIC = ("Pincode", "Adult_Enrolment", "Child_Enrolment", "Bio_Update", "Demo_Update")


def quality_counts(lines: DataFrame) -> DataFrame:
    """Per file and column, the cells cleaning has to repair.

    For Pincode and the four counts: cells null or not a finite number, and
    finite numbers below zero. For Date: cells null or in no accepted format.
    Every file with lines gets all six rows, zeros included.
    """
    d = with_numeric_parts(distinct_lines(lines), QUALITY_NUMERIC)
    aggs = []
    for h in QUALITY_NUMERIC:
        v = F.col(f"{h}__num")
        aggs += [
            F.count_if(v.isNull()).alias(f"{h}__junk"),
            F.count_if(v < 0).alias(f"{h}__neg"),
        ]
    aggs += [
        F.count_if(parse_report_date(F.col("Date")).isNull()).alias("Date__junk"),
        F.lit(0).cast("bigint").alias("Date__neg"),
    ]
    wide = d.groupBy("file_id").agg(*aggs)
    cols = list(QUALITY_NUMERIC) + ["Date"]
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__junk").alias("null_or_junk"),
                    F.col(f"{c}__neg").alias("negative"),
                )
                for c in cols
            ]
        )
    )
    return wide.select("file_id", stacked.alias("q")).select("file_id", "q.*")


def _line_fingerprint(seed: int) -> F.Column:
    """64-bit hash of a line's number and cells, with nulls told apart from text."""
    parts = [F.lit(seed), F.col("line_no")]
    for h in REPORT_HEADERS:
        parts += [F.col(h).isNull(), F.coalesce(F.col(h), F.lit(""))]
    return F.xxhash64(*parts).cast("decimal(20,0)")


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose lines repeat another file's lines exactly.

    Each file gets a 128-bit content fingerprint: two independent 64-bit
    hashes of every (line_no, cells) summed over its distinct lines, plus the
    line count. Sums do not depend on line order, so the fingerprint is one
    aggregation per file and files are grouped by equal fingerprints with no
    pairwise comparison. Files without lines are not compared.
    """
    d = distinct_lines(lines)
    prints = d.groupBy("file_id").agg(
        F.count("*").alias("_lines"),
        F.sum(_line_fingerprint(1)).alias("_h1"),
        F.sum(_line_fingerprint(2)).alias("_h2"),
    )
    key = ["_lines", "_h1", "_h2"]
    # Aggregate-and-join rather than a window: one content may be shared by a
    # large share of all files, and the aggregation combines map-side.
    groups = prints.groupBy(*key).agg(
        F.min("file_id").alias("first_file_id"), F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    grouped = prints.join(groups, key).select("file_id", "first_file_id", "copies")
    return grouped


def lines_of(lines: DataFrame) -> DataFrame:
    """Distinct line count per file."""
    return distinct_lines(lines).groupBy("file_id").agg(F.count("*").alias("lines"))


def upload_quality_daily(files: DataFrame, lines: DataFrame, session_tz: str) -> DataFrame:
    """Per upload day (UTC): files, files passing the check, lines, and cells needing repair.

    ``junk_cells`` counts null or non-numeric postal code and count cells,
    ``negative_cells`` negative numbers, ``bad_dates`` dates in no accepted
    format; ``repaired_share`` is all of them over the day's line count.
    """
    verdicts = validate_files(files, lines)
    quality = quality_counts(lines).groupBy("file_id").agg(
        F.sum(F.when(F.col("column_name") != "Date", F.col("null_or_junk")).otherwise(0)).alias("_junk"),
        F.sum("negative").alias("_neg"),
        F.sum(F.when(F.col("column_name") == "Date", F.col("null_or_junk")).otherwise(0)).alias("_bad"),
    )
    day = F.to_date(F.to_utc_timestamp(F.col("uploaded_at"), session_tz))
    j = files.select("file_id", day.alias("upload_date")).join(verdicts, "file_id").join(quality, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    out = j.groupBy("upload_date").agg(
        F.count("*").alias("files"),
        F.count_if("is_valid").alias("valid_files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("_junk"), zero).cast("bigint").alias("junk_cells"),
        F.coalesce(F.sum("_neg"), zero).cast("bigint").alias("negative_cells"),
        F.coalesce(F.sum("_bad"), zero).cast("bigint").alias("bad_dates"),
    )
    return out.withColumn(
        "repaired_share",
        F.when(
            F.col("lines") > 0,
            (F.col("junk_cells") + F.col("negative_cells") + F.col("bad_dates")) / F.col("lines"),
        ),
    )
