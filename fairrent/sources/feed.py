"""Read, validate and parse landed pages of the listing feed.

A pull is one paginated request. It is read from page 0 through the first page that is not full.
The whole pull fails if any of those pages is missing or is not a JSON array of objects. Validation
uses only page sizes, so page bodies are shuffled only for selected pages that have duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.functions import json_text
from fairrent.operators.ordering import RangePartitions, Total
from fairrent.operators.rows import union_by_name
from fairrent.runtime import broadcast_if_small, create_local_df, materialize
from fairrent.schema import FEED_FIELD_NAMES, NUMERIC_COLUMNS, TABLE_TYPES, UNDECLARED

PAGE_KEY = ["pull_id", "page_no"]
OK = "ok"
ABSENT_PAGE = "absent_page"
BAD_PAGE = "bad_page"
DROPPED_KEYS = ("history",)


@dataclass(frozen=True)
class Paging:
    """Pagination settings. ``page_size`` is the number of listings on a full page."""

    page_size: int = 500

    def continues(self) -> Column:
        """Return whether the ``size`` column indicates a full page, so pagination continues."""
        return F.col("size").eqNullSafe(self.page_size)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``batch_date=<date>/pull_id=<id>/<page_no>.json`` files as ``listing_pages`` rows."""
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="[0-9]*.json")
    if files_df.isEmpty():
        return create_local_df(spark, [], TABLE_TYPES["listing_pages"])
    return files_df.selectExpr(
        "bigint(pull_id) AS pull_id",
        "int(substring_index(_metadata.file_name, '.', 1)) AS page_no",
        "date(batch_date) AS batch_date",
        "cast(modificationTime AS timestamp_ntz) AS fetched_at",
        "string(content) AS body",
    )


def compute_page_sizes(pages: DataFrame) -> DataFrame:
    """Return each page's key, date and ``size`` (its listing count, or null if malformed)."""
    size = json_text.count_objects(F.col("body"))
    return pages.select(*PAGE_KEY, "batch_date", size.alias("size"))


def check_pages(page_sizes: DataFrame, pagination: Paging = Paging()) -> DataFrame:
    """Deduplicate ``compute_page_sizes`` rows and add each pull's ``stop_page`` and ``outcome``.

    ``copies`` counts how many times a page landed. Other non-key columns take their minimum across
    those duplicates. ``page_sizes`` is scanned more than once.
    """
    # Pagination can stop at a landed page that is not full, at page 0, or right after a full page.
    next_page = F.when(
        pagination.continues(), F.col("page_no").cast("bigint") + 1
    ).otherwise(0)
    candidate_pages = page_sizes.withColumn("next_page", next_page).selectExpr(
        "pull_id",
        "stack(2, bigint(page_no), size, true, next_page, null, false) AS (page_no, size, landed)",
    )
    outcome = f"""CASE WHEN NOT landed THEN '{ABSENT_PAGE}' WHEN size IS NULL THEN '{BAD_PAGE}'
                       ELSE '{OK}' END"""
    stop_pages = (
        candidate_pages.groupBy(*PAGE_KEY)
        .agg(F.max("size").alias("size"), F.max("landed").alias("landed"))
        .where((F.col("page_no") >= 0) & ~pagination.continues())
        .groupBy("pull_id")
        .agg(F.expr(f"min(struct(page_no, {outcome} AS outcome)) AS stop"))
        .selectExpr("pull_id", "int(stop.page_no) AS stop_page", "stop.outcome")
    )
    min_aggs = [
        F.min(name).alias(name) for name in page_sizes.columns if name not in PAGE_KEY
    ]
    distinct_pages = page_sizes.groupBy(*PAGE_KEY).agg(
        *min_aggs, F.count("*").alias("copies")
    )
    return materialize(distinct_pages.join(broadcast_if_small(stop_pages), "pull_id"))


def validate_pages(pages: DataFrame, pagination: Paging = Paging()) -> DataFrame:
    """Run ``check_pages`` on landed pages, scanning their bodies only once."""
    return check_pages(materialize(compute_page_sizes(pages)), pagination)


def is_accepted() -> Column:
    """Return whether a checked page is in a successful pull, from page 0 through ``stop_page``."""
    return F.expr(f"outcome = '{OK}' AND page_no >= 0 AND page_no <= stop_page")


def filter_accepted_pages(checked_pages: DataFrame) -> DataFrame:
    """Return the accepted pages that contain at least one listing."""
    return checked_pages.where(is_accepted() & (F.col("size") > 0))


def audit_pulls(checked_pages: DataFrame) -> DataFrame:
    """Summarize each pull's stop page, outcome, listing count, and landed and ignored pages."""
    pulls = checked_pages.groupBy("pull_id", "outcome", "stop_page").agg(
        F.min("batch_date").alias("batch_date"),
        F.sum(F.when(is_accepted(), F.col("size")).otherwise(0)).alias("listing_count"),
        F.count("*").alias("pages_landed"),
        F.expr("count_if(page_no > stop_page) AS pages_ignored"),
    )
    return pulls.select(
        "pull_id", "batch_date", *pulls.drop("pull_id", "batch_date").columns
    )


def failed_pages(pages: DataFrame, checked_pages: DataFrame) -> DataFrame:
    """Return the deduplicated pages of failed pulls, with the failure reason."""
    failed = deduplicate_pages(pages, checked_pages.where(F.col("outcome") != OK))
    return failed.select(*pages.columns, "outcome", "stop_page")


def deduplicate_pages(pages: DataFrame, selected: DataFrame) -> DataFrame:
    """Join landed pages to the ``selected`` checked pages, keeping one row per page key."""
    non_key_columns = [name for name in pages.columns if name not in PAGE_KEY]
    selected = broadcast_if_small(selected.drop(*non_key_columns))
    unique, duplicates = (
        pages.join(selected.where(c), PAGE_KEY) for c in ("copies = 1", "copies > 1")
    )
    return union_by_name(unique, duplicates.dropDuplicates(PAGE_KEY))


def with_listing_offsets(accepted_pages: DataFrame) -> DataFrame:
    """Add each page's ``listings_before`` offset, so listings can be numbered without a sort."""
    totals = RangePartitions(accepted_pages, PAGE_KEY).running_totals(
        {"listings": Total("size")}
    )
    return totals.selectExpr(
        *accepted_pages.columns, "listings_upto - size AS listings_before"
    )


def explode_entries(pages: DataFrame, selected: DataFrame) -> DataFrame:
    """Explode the ``selected`` pages into one row per JSON object, adding ``pos`` and ``entry``."""
    entries = F.posexplode(json_text.parse_objects(F.col("body"))).alias("pos", "entry")
    return deduplicate_pages(pages, selected).select("*", entries).drop("body")


def extract_undeclared_fields() -> Column:
    """Return the key-value pairs of ``entry``, excluding listing columns and ``DROPPED_KEYS``."""
    return json_text.get_members(
        F.col("entry"), without=[*FEED_FIELD_NAMES.values(), *DROPPED_KEYS]
    )


def entries_to_listings(entries: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Select ``passthrough`` and typed listing columns, with other keys as ``undeclared`` JSON."""
    values = {
        name: json_text.get_member(F.col("entry"), key)
        for name, key in FEED_FIELD_NAMES.items()
    }
    typed = [
        _cast_json_value(F.col(name), name in NUMERIC_COLUMNS).alias(name)
        for name in FEED_FIELD_NAMES
    ]
    undeclared = json_text.to_json_object(extract_undeclared_fields()).alias(UNDECLARED)
    return entries.withColumns(values).select(*passthrough, *typed, undeclared)


def read_listings(pages: DataFrame, selected: DataFrame) -> DataFrame:
    """Parse the ``selected`` pages into listings, each with its page key, ``pos`` and date."""
    return entries_to_listings(
        explode_entries(pages, selected), *PAGE_KEY, "pos", "batch_date"
    )


def profile_fields(pages: DataFrame, accepted_pages: DataFrame) -> DataFrame:
    """Count how often each feed field is absent, has each JSON type, or is lost, per batch date.

    A value is lost if it is non-null but becomes null when cast to its numeric column. A field
    that appears on any date is reported for every date.
    """
    fields = F.inline(json_text.get_members(F.col("entry"), without=DROPPED_KEYS))
    value = F.col("value")
    is_numeric = F.col("key").isin([FEED_FIELD_NAMES[n] for n in NUMERIC_COLUMNS])
    conditions = {
        f"{name}_count": F.col("type") == name for name in json_text.JSON_TYPES
    }
    conditions["lost_count"] = (
        is_numeric & value.isNotNull() & _cast_json_value(value, True).isNull()
    )
    counts = materialize(
        explode_entries(pages, accepted_pages)
        .select("batch_date", fields)
        .withColumn("type", json_text.json_type(value))
        .groupBy("batch_date", F.col("key").alias("field"))
        .agg(
            F.count("*").alias("present"),
            *(F.count_if(c).alias(n) for n, c in conditions.items()),
        )
    )
    daily_totals = accepted_pages.groupBy("batch_date").agg(
        F.sum("size").alias("objects")
    )
    calendar = daily_totals.agg(
        F.collect_list(F.struct("batch_date", "objects"))
    ).scalar()
    field_names = counts.select("field").distinct().withColumn("calendar", calendar)
    field_dates = field_names.select("field", F.inline("calendar"))
    profile = field_dates.join(counts, ["batch_date", "field"], "left")
    return profile.fillna(0).select(
        "batch_date",
        "field",
        F.col("field").isin(*FEED_FIELD_NAMES.values()).alias("declared"),
        F.expr("objects - present AS absent_count"),
        *conditions,
    )


def _cast_json_value(value: Column, is_numeric: bool) -> Column:
    return (
        json_text.as_number(value, accept_text=True)
        if is_numeric
        else json_text.as_text(value)
    )
