"""Training set history and market trends across daily batches.

The training set is the base set upserted with every batch by listing id. The upserts are never
replayed day by day: each id is reduced to at most one row per period first, so windows over an id
or over all dates are bounded by the number of periods.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairrent.functions.times import next_sunday
from fairrent.operators.rows import keep_last, union_by_name
from fairrent.operators.stations import StationIndex
from fairrent.operators.summaries import describe
from fairrent.schema import ARRIVAL_ORDER, BASE_COLUMNS, LISTING_COLUMNS


def batch_dates(batches: DataFrame) -> list[date]:
    """Return the distinct batch dates, oldest first. One value per day is safe to collect."""
    return sorted(
        batches.select("batch_date").distinct().toArrow()["batch_date"].to_pylist()
    )


def filter_by_dates(batches: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to the given dates, using literals to enable partition pruning."""
    return batches.where(F.col("batch_date").isin(sorted(days)))


def get_latest_date(batches: DataFrame) -> date | None:
    """Return the latest ``batch_date``, or None if there are no rows."""
    return batches.agg(F.max("batch_date")).first()[0]


def get_latest_batch(batches: DataFrame) -> DataFrame:
    """Return all rows for the latest ``batch_date``."""
    latest_date = get_latest_date(batches)
    if latest_date is None:
        raise LookupError("No daily batch is stored")
    return filter_by_dates(batches, [latest_date])


def split_latest(batches: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split into (older, recent), where recent spans ``days`` calendar days to the latest date."""
    latest_date = get_latest_date(batches)
    if latest_date is None:
        return batches, batches
    is_recent = F.col("batch_date") > latest_date - timedelta(days)
    return batches.where(~is_recent), batches.where(is_recent)


def accumulated(
    base: DataFrame, batches: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Return the upserted training set: each id's latest batch row, else its latest base row."""
    return keep_last(
        union_by_name(base, batches).select(*columns, *ARRIVAL_ORDER)
    ).select(*columns)


def growth(base: DataFrame, training_set: DataFrame) -> DataFrame:
    """Return a single row comparing the sizes of the training set and the base set."""
    combined = union_by_name(
        base.selectExpr("1 AS in_base"), training_set.selectExpr("1 AS in_set")
    )
    sizes = combined.selectExpr(
        "count(in_base) AS base_size", "count(in_set) AS accumulated_size"
    )
    growth_df = sizes.withColumn("growth", F.expr("accumulated_size - base_size"))
    return growth_df.withColumn(
        "growth_percentage", F.expr("try_divide(100D * growth, base_size)")
    )


def upsert_statistics(base: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the rows added, duplicates removed and resulting training set size per batch date."""
    combined = union_by_name(batches.select("id", "batch_date"), base.select("id"))
    first_date = F.expr(
        "if(any(batch_date IS NULL), null, min(batch_date)) AS batch_date"
    )
    first_seen = (
        combined.groupBy("id").agg(first_date).withColumn("is_first", F.lit(True))
    )
    daily_counts = (
        union_by_name(combined, first_seen)
        .groupBy("batch_date")
        .agg(
            F.expr("count_if(is_first IS NULL) AS added_rows"),
            F.expr("count(is_first) AS new"),
        )
    )
    date_window = Window.orderBy("batch_date")
    # The base set (null date) is stored with its duplicates; the first upsert removes them.
    stored_rows = F.expr("if(batch_date IS NULL, added_rows, final_size)")
    removed = (
        F.lag(stored_rows, 1, 0).over(date_window)
        + F.col("added_rows")
        - F.col("final_size")
    )
    return (
        daily_counts.withColumn("final_size", F.sum("new").over(date_window))
        .select(
            "batch_date",
            "added_rows",
            removed.alias("duplicates_removed"),
            "final_size",
        )
        .where("batch_date IS NOT NULL")
    )


def change_log(base: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the upserts that inserted a listing or changed a base column, per id and date."""
    combined = union_by_name(base, batches).select(*BASE_COLUMNS, *ARRIVAL_ORDER)
    new = F.struct(*(name for name in BASE_COLUMNS if name != "id"))
    old = F.lag(new).over(Window.partitionBy("id").orderBy("batch_date"))
    return (
        keep_last(combined, ["id", "batch_date"])
        .select("id", "batch_date", "ingest_seq", new.alias("new"), old.alias("old"))
        .where("batch_date IS NOT NULL AND NOT (new <=> old)")
        .selectExpr(
            "id",
            "batch_date",
            "if(old IS NULL, 'insert', 'update') AS change_type",
            "ingest_seq",
            "old.price AS old_price",
            "new.price AS new_price",
        )
    )


def weekly_versions(df: DataFrame) -> DataFrame:
    """Build weekly listing versions (SCD Type 2) from the union of base and batch rows.

    A version is in the training set from Sunday ``valid_from`` (inclusive) to ``valid_until``
    (exclusive). ``valid_from`` is null for base rows; ``valid_until`` is null for current versions.
    """
    versions = keep_last(
        df.withColumn("valid_from", next_sunday()), ["id", "valid_from"]
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("id").orderBy("valid_from")
    )
    return versions.withColumn("valid_until", next_valid_from)


def as_of_sunday(versions: DataFrame, sunday: date) -> DataFrame:
    """Return the training set snapshot as of ``sunday``, from the output of ``weekly_versions``."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= sunday)
    not_expired = F.isnull("valid_until") | (F.col("valid_until") > sunday)
    return versions.where(has_started & not_expired)


def weekly_set_summaries(base: DataFrame, batches: DataFrame) -> DataFrame:
    """Return training set size, remaining base rows and mean rent for each Sunday after a batch."""
    versions = weekly_versions(
        union_by_name(base, batches).select("id", "price", *ARRIVAL_ORDER)
    )
    intervals = versions.groupBy("valid_from", "valid_until").agg(
        F.count("*").alias("size"),
        F.count("price").alias("priced"),
        F.sum("price").alias("rent"),
    )
    sundays = (
        intervals.selectExpr(
            "*",
            "coalesce(valid_from, min(valid_from) OVER ()) AS first_sunday",
            "coalesce(valid_until - 7, max(valid_from) OVER ()) AS last_sunday",
        )
        .where("first_sunday <= last_sunday")
        .selectExpr(
            "*",
            "explode(sequence(first_sunday, last_sunday, INTERVAL 7 DAYS)) AS training_date",
        )
    )
    summaries = sundays.groupBy("training_date").agg(
        F.expr("sum(size) AS training_rows"),
        F.expr("sum(if(valid_from IS NULL, size, 0)) AS base_rows"),
        F.expr("sum(priced) AS priced_rows"),
        F.expr("try_divide(sum(rent), sum(priced)) AS avg_price"),
        F.expr("max(valid_from) AS last_change"),
    )
    return summaries.where("last_change = training_date").drop("last_change")


def rent_trends(batches: DataFrame, stations: StationIndex) -> DataFrame:
    """Return the exact median rent and its week-over-week ratio per station and week.

    Listings are deduplicated to their latest row in each week.
    """
    weekly = batches.select(
        *("id", "latitude", "longitude", "price", "batch_date", "ingest_seq"),
        F.trunc("batch_date", "week").alias("week_start"),
    )
    listings = stations.tag(
        keep_last(weekly, ["id", "week_start"]).where("price IS NOT NULL")
    )
    medians = describe(
        listings, "price", ["station", "week_start"], {"median_price": 0.5}
    )
    station_window = Window.partitionBy("station").orderBy(F.unix_date("week_start"))
    return medians.select(
        "station",
        "week_start",
        F.col("value_count").alias("listing_count"),
        "median_price",
        F.max("median_price")
        .over(station_window.rangeBetween(-7, -7))
        .alias("previous_median"),
    ).withColumn("median_ratio", F.try_divide("median_price", "previous_median"))
