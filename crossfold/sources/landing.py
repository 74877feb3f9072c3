"""Landed raw files: stage the newest copy of each path, validate, decode sheet exports.

A landing is a file listing with Spark's ``binaryFile`` schema ``path, modificationTime,
length, content`` (``read_file_listing`` reads one from storage). A sheet export is a CSV
of one sheet: a first line to skip, then one line per sheet row starting at column A.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfold.functions.csvtext import decode_text, ends_in_quotes, is_utf8, split_fields, split_lines


def read_file_listing(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) as ``path, modificationTime, length, content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def newest_copies(listing: DataFrame) -> DataFrame:
    """One row per path: the latest ``modificationTime``; on a tie the longer content, then the
    greater content bytes. The struct maximum orders by exactly those fields, and it is
    combined map-side so each task ships at most one copy per path."""
    best = listing.groupBy("path").agg(F.max(F.struct("modificationTime", "length", "content")).alias("_b"))
    return best.select("path", "_b.modificationTime", "_b.length", "_b.content")


def stage_raw_files(listing: DataFrame, dst: str) -> DataFrame:
    """Write the newest copy of every path as the raw landing table at ``dst``, replacing the
    previous table, and read it back. Empty and undecodable files are kept here."""
    newest_copies(listing).write.mode("overwrite").parquet(dst)
    return listing.sparkSession.read.schema(listing.schema).parquet(dst)


def line_count(content) -> F.Column:
    """Lines of a file's text, counted from its line breaks without building the lines: a
    final line break ends the last line; an empty text has none."""
    text = decode_text(content)
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return breaks + F.when((text == "") | text.endswith("\n"), 0).otherwise(1)


def file_status(length, content) -> F.Column:
    n = line_count(content)
    return (
        F.when(length == 0, "empty")
        .when(~is_utf8(content), "not_utf8")
        .when(n < 2, "no_rows")
        .otherwise("ok")
    )


def validate_landed_files(listing: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Check every copy: ``empty``, ``not_utf8`` (a leading byte-order mark is allowed),
    ``no_rows`` (fewer than two lines) or ``ok``; ``n_lines`` for ``ok`` and ``no_rows``.
    With ``quarantine``, the bad copies are written there with their status."""
    status = file_status(F.col("length"), F.col("content"))
    checked = listing.select(
        "path",
        "modificationTime",
        "length",
        status.alias("status"),
        F.when(status.isin("ok", "no_rows"), line_count(F.col("content")).cast("bigint")).alias("n_lines"),
    )
    if quarantine is not None:
        bad = listing.select("*", status.alias("status")).where(F.col("status") != "ok")
        bad.write.mode("overwrite").parquet(quarantine)
    return checked


def decode_sheet_exports(files: DataFrame) -> DataFrame:
    """Grid rows of valid sheet exports: ``sheet_id`` (the path), ``row_idx`` (line number after
    the skipped first line) and ``cells``. Files that are not valid get no rows."""
    ok = files.where(file_status(F.col("length"), F.col("content")) == "ok")
    lines = ok.select("path", F.posexplode(split_lines(decode_text(F.col("content")))).alias("pos", "line"))
    return lines.where(F.col("pos") >= 1).select(
        F.col("path").alias("sheet_id"),
        (F.col("pos") - 1).cast("bigint").alias("row_idx"),
        split_fields(F.col("line")).alias("cells"),
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """``path, modificationTime, length, status`` of files that give no rows, and of those with status
    ``open_quote``, where a quoted field never closes and so holds the rest of the file."""
    status = file_status(F.col("length"), F.col("content"))
    open_quote = (status == "ok") & ends_in_quotes(decode_text(F.col("content")))
    judged = files.select("path", "modificationTime", "length", F.when(open_quote, "open_quote").otherwise(status).alias("status"))
    return judged.where("status != 'ok'")


def scan_sheet_grid(listing: DataFrame, skipped: str | None = None) -> DataFrame:
    """Decode the newest copy of every landed sheet export into grid rows. With ``skipped``,
    the newest copies that cannot be decoded, or only in part, are reported there with their status."""
    newest = newest_copies(listing)
    if skipped is not None:
        unreadable_files(newest).write.mode("overwrite").parquet(skipped)
    return decode_sheet_exports(newest)
