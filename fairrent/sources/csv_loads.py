"""Read and write CSV training loads, where the set and order of columns vary between files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.functions.csv_text import extract_header, split_fields, split_records
from fairrent.functions.numbers import parse_number
from fairrent.operators.ordering import with_row_number
from fairrent.operators.rows import with_column_evaluated_once
from fairrent.runtime import broadcast_if_small
from fairrent.schema import FEED_FIELD_NAMES, NUMERIC_COLUMNS, UNDECLARED, quoted

# These options round-trip any string, except that empty strings are read back as null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_HEADER_NAMES = FEED_FIELD_NAMES | {UNDECLARED: "otherKeys"}
RECORDS_PER_FILE = 50_000


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read files as (file_id, file_name, csv_text) rows, numbered from 1 in path order.

    Each file is loaded as a single value, which suits many small files. Use ``read_load`` to
    stream large ones.
    """
    files_df = spark.read.format("binaryFile").load(location)
    file_ids = broadcast_if_small(
        with_row_number(files_df.select("path"), "file_id", ["path"])
    )
    return files_df.join(file_ids, "path").selectExpr(
        "file_id", "path AS file_name", "string(content) AS csv_text"
    )


def read_load(spark: SparkSession, location: str, multi_line: bool = True) -> DataFrame:
    """Read a load of any size whose files share a header, adding a sequential ``row_no``.

    Listing columns are renamed and cast; other columns remain strings. Files are splittable across
    tasks only when ``multi_line`` is disabled, which is safe if no field contains a line break.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "enforceSchema": False,
    }
    records = spark.read.csv(location, **options)
    column_names = {key: name for name, key in CSV_HEADER_NAMES.items()}
    columns = [
        _cast_column(F.col(quoted(key)), column_names.get(key, key))
        for key in records.columns
    ]
    sort_keys = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    with_sort_key = records.select(*columns, F.struct(*sort_keys).alias("_place"))
    return with_row_number(with_sort_key, "row_no", ["_place"]).drop("_place")


def parse_loads(loads: DataFrame) -> DataFrame:
    """Parse CSV text into one row per record, with file_id, record_no and the listing columns.

    Columns are resolved from each file's header. Missing columns, empty fields and unparseable
    numbers become null, so malformed input never fails a file. Records are repartitioned before
    their fields are split, so that one large file does not bottleneck on a single task.
    """
    indices = ", ".join(
        f"int(array_position(header, '{key}')) - 1" for key in FEED_FIELD_NAMES.values()
    )
    records = (
        loads.withColumn("header", split_fields(extract_header(F.col("csv_text"))))
        .selectExpr("file_id", "csv_text", f"array({indices}) AS places")
        .select("file_id", "places", F.posexplode(split_records(F.col("csv_text"))))
        .where("pos > 0")
        .repartition("file_id", "pos")
    )
    fields = with_column_evaluated_once(records, "fields", split_fields(F.col("col")))
    record_no = F.col("pos").cast("bigint").alias("record_no")
    columns = [
        _cast_column(F.expr(f"get(fields, places[{i}])"), name)
        for i, name in enumerate(FEED_FIELD_NAMES)
    ]
    return fields.select("file_id", record_no, *columns)


def _cast_column(text: Column, name: str) -> Column:
    return (parse_number(text) if name in NUMERIC_COLUMNS else text).alias(name)


def write_load(listings: DataFrame, folder: str) -> None:
    """Write listings as CSV to a new folder, using the feed's field names as the header.

    Undeclared fields are stored as JSON in the last column, so the header stays the same even if
    the feed's schema changes.
    """
    columns = [
        F.col(name).alias(header_name) for name, header_name in CSV_HEADER_NAMES.items()
    ]
    writer = listings.select(*columns).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    )
    writer.options(**CSV_OPTIONS).csv(folder)
