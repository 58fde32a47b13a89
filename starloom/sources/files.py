"""Raw file readers: JSON trees, daily CSV folders and period-bounded log reads.

Every reader declares its schema (no inference pass) and records the file a
row came from in ``source_file``, relative to the folder that was read, so the
result has the same shape as the stored raw tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import LISTEN_CSV_RAW, LISTEN_LOG_RAW, SONG_FILE_RAW
from starloom.session import path_exists, use_utc



def source_file_column(root: str) -> Column:
    """``_metadata.file_path`` with everything up to ``root/`` removed."""
    bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", root.rstrip("/"))
    bare = bare.lstrip("/")
    # file paths come percent-encoded; a plus sign in a name stands for itself
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, bare) + F.lit(len(bare) + 1)) if bare else path


def read_log_json(spark: SparkSession, root: str) -> DataFrame:
    """All JSON-lines log files at any depth under ``root``."""
    use_utc(spark)
    df = (
        spark.read.schema(LISTEN_LOG_RAW)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .json(root)
    )
    return df.select(*LISTEN_LOG_RAW.fieldNames(), source_file_column(root).alias("source_file"))


# The driver holds about a kilobyte for each file of a read.
MOST_FILES = 50_000


def _file_groups(spark: SparkSession, root: str, most: int) -> Iterator[list[str]]:
    """Files and folders that together hold all files under ``root``, in groups of about ``most`` files."""
    if not path_exists(spark, root):
        yield [root]
        return
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def parts(path) -> Iterator[tuple[str, int]]:
        held = fs.getContentSummary(path)
        if held.getFileCount() <= most or held.getDirectoryCount() <= 1:
            # a path to read is a pattern, in which these characters would not stand for themselves
            yield re.sub(r"([{}\[\]*?\\])", r"\\\1", path.toString()), held.getFileCount()
            return
        for child in fs.listStatus(path):
            if not child.getPath().getName().startswith(("_", ".")):
                yield from parts(child.getPath())

    group, files = [], 0
    for path, count in parts(top):
        if group and files + count > most:
            yield group
            group, files = [], 0
        group.append(path)
        files += count
    yield group or [root]


def _whole_files(spark: SparkSession, root: str, paths: list[str] | None) -> DataFrame:
    """Text (``value``) and name of each JSON file at any depth under ``root``, or under ``paths`` in it.

    Read as binary files: for each small file the text source costs three times as much.
    """
    use_utc(spark)
    read = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
    return read.load(paths or root).select(F.col("content").cast("string").alias("value"), source_file_column(root).alias("source_file"))


def catalog_parts(spark: SparkSession, root: str, first_only: bool = False, most: int = MOST_FILES) -> Iterator[DataFrame]:
    """The catalog under ``root`` in parts of about ``most`` files, to be stored one after another.

    A catalog has a file for nearly every song; a single read would hold the names of all of them
    on the driver. ``first_only`` reads as :func:`read_catalog_first_records` does.
    """
    read = read_catalog_first_records if first_only else read_catalog_json
    for paths in _file_groups(spark, root, most):
        yield read(spark, root, paths).coalesce(4 * spark.sparkContext.defaultParallelism)


def read_catalog_json(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """All catalog JSON files at any depth under ``root`` (or under ``paths`` in it), one row per record.

    ``line_no`` is the record's line in its file from 0; a file holding two
    records gives two rows.
    """
    files = _whole_files(spark, root, paths)
    lines = files.select(
        "source_file",
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("line_no", "line"),
    ).where(F.trim("line") != "")
    rec = F.from_json("line", SONG_FILE_RAW)
    return lines.select(
        "source_file", F.col("line_no").cast("int").alias("line_no"),
        *[rec[c].alias(c) for c in SONG_FILE_RAW.fieldNames()],
    )


def read_catalog_first_records(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Only the first record of each catalog file, without parsing the others."""
    files = _whole_files(spark, root, paths)
    rec = F.from_json(F.substring_index(F.ltrim("value"), "\n", 1), SONG_FILE_RAW)
    return files.select("source_file", *[rec[c].alias(c) for c in SONG_FILE_RAW.fieldNames()])


def read_events_csv(spark: SparkSession, root: str) -> DataFrame:
    """All daily CSV files under ``root``: header skipped, every field kept as text.

    Doubled quotes inside quoted fields are read as one quote; nothing is
    trimmed. A CSV field cannot hold a null, so the empty fields the parser
    reports as null are returned as empty strings.
    """
    use_utc(spark)
    df = (
        spark.read.schema(LISTEN_CSV_RAW)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("encoding", "UTF-8")
        .csv(root)
    )
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LISTEN_CSV_RAW.fieldNames()],
        source_file_column(root).alias("source_file"),
    )


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def daily_log_paths(start: dt.date, end: dt.date) -> dict[str, list[str]]:
    """Month folders ``log_data/YYYY/MM`` of a date range and the daily file names in each."""
    months: dict[str, list[str]] = {}
    for d in _days(start, end):
        months.setdefault(f"log_data/{d:%Y}/{d:%m}", []).append(f"{d:%Y-%m-%d}-events.json")
    return months


def read_log_period(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Raw log lines of the daily files whose name date lies in ``[start, end]``.

    Only the month folders of the range are listed, and within them only the
    files of the range are read, so the cost follows the period, not the log.
    Selection is by file: late lines arriving in a file of the range are
    included whatever their ``ts``.
    """
    use_utc(spark)
    base = root.rstrip("/")
    months = daily_log_paths(start, end)
    folders = [f"{base}/{m}" for m in months if path_exists(spark, f"{base}/{m}")]
    names = [n for m, ns in months.items() for n in ns]
    if not folders or start > end:
        empty = spark.createDataFrame([], LISTEN_LOG_RAW)
        return empty.withColumn("source_file", F.lit(None).cast("string"))
    df = (
        spark.read.schema(LISTEN_LOG_RAW)
        .option("pathGlobFilter", "{" + ",".join(names) + "}")
        .json(folders)
    )
    return df.select(*LISTEN_LOG_RAW.fieldNames(), source_file_column(base).alias("source_file"))


def read_quoted_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV written with a header and quoted fields, every column read back as text.

    Quoted empty fields come back as empty strings; nothing is trimmed.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def read_json_by_paths(
    spark: SparkSession, root: str, columns: list[tuple[str, str, str]], glob: str = "*.json"
) -> DataFrame:
    """JSON-lines files read through one JSON path per output column.

    ``columns`` lists ``(name, json_path, type)``, for example
    ``("user_id", "$.userId", "string")``. Each line is parsed once into a
    variant; a path that is missing or does not convert gives null, and a
    line that is not JSON gives a row of nulls rather than failing the load.
    """
    use_utc(spark)
    lines = spark.read.text(root, recursiveFileLookup=True, pathGlobFilter=glob).select(
        F.try_parse_json("value").alias("_v"), source_file_column(root).alias("source_file")
    )
    return lines.select(
        *[F.try_variant_get("_v", path, dtype).alias(name) for name, path, dtype in columns],
        "source_file",
    )
