"""Deal detection and summary statistics for scored listings.

``price_diff`` is the asking rent minus the predicted rent, so it is negative when underpriced.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairrent.functions.numbers import money
from fairrent.operators.ordering import with_row_number

DEAL_MARGIN = 100.0
TOP_COUNT = 10
UNDER, OVER = "under", "over"

# Up to this rank, Spark pushes a ranking window's limit down to each task before the shuffle.
_MAX_PUSHED_RANK = 1000


def is_deal(
    price_diff: Column | str = "price_diff", margin: float = DEAL_MARGIN
) -> Column:
    """Return whether the rent is more than ``margin`` below the prediction; false if it is null."""
    price_diff = F.col(price_diff) if isinstance(price_diff, str) else price_diff
    return F.coalesce(price_diff < -margin, F.lit(False))


def filter_mispriced(scored_df: DataFrame, margin: float = DEAL_MARGIN) -> DataFrame:
    """Keep rows more than ``margin`` from the prediction and add ``direction`` (under or over)."""
    direction = F.when(F.col("price_diff") < 0, UNDER).otherwise(OVER)
    return scored_df.where(F.abs("price_diff") > margin).withColumn(
        "direction", direction
    )


def filter_matching_deals(
    scored_df: DataFrame, criteria: Column, margin: float = DEAL_MARGIN
) -> DataFrame:
    """Keep deals that match a renter's ``criteria``. A null predicate counts as false."""
    return scored_df.where(criteria & is_deal(margin=margin))


def rank_by_value(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``deal_rank``: most underpriced first, null rents last, ties in ingestion order."""
    return with_row_number(
        scored_df, "deal_rank", [F.asc_nulls_last("price_diff"), "ingest_seq"], by
    )


def get_top_mispriced(
    scored_df: DataFrame, by: Sequence[str] = (), count: int = TOP_COUNT
) -> DataFrame:
    """Return the top ``count`` rows per group and ``direction`` (underpriced or overpriced)."""
    exploded_df = scored_df.where("price_diff IS NOT NULL").withColumn(
        "direction", F.explode(F.lit([UNDER, OVER]))
    )
    partition_keys = [*by, "direction"]
    sort_keys = [
        F.expr(f"if(direction = '{UNDER}', price_diff, -price_diff)"),
        "ingest_seq",
    ]
    if count < _MAX_PUSHED_RANK:
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        )
        ranked_df = exploded_df.withColumn("deal_rank", rank)
    else:
        ranked_df = with_row_number(exploded_df, "deal_rank", sort_keys, partition_keys)
    top_df = ranked_df.where(F.col("deal_rank") <= count)
    return top_df.withColumn("deal_rank", F.col("deal_rank").cast("bigint"))


def error_aggregates(error_expr: str = "price_diff", prefix: str = "") -> list[Column]:
    """Return ``mae``, ``mse`` and ``rmse`` aggregates of a SQL expression, ignoring nulls."""
    mse = f"avg(({error_expr}) * ({error_expr}))"
    return [
        F.expr(f"avg(abs({error_expr})) AS {prefix}mae"),
        F.expr(f"{mse} AS {prefix}mse"),
        F.expr(f"sqrt({mse}) AS {prefix}rmse"),
    ]


def scoring_aggregates(margin: float = DEAL_MARGIN) -> list[Column]:
    """Return aggregates for row count, mean rents, ``price_diff`` stddev and deal count."""
    return [
        F.expr("count(*) AS total_predictions"),
        F.expr("avg(price_preds) AS avg_predicted_price"),
        F.expr("avg(price) AS avg_actual_price"),
        F.expr("stddev_samp(price_diff) AS price_diff_std"),
        F.count_if(is_deal(margin=margin)).alias("good_deals_count"),
    ]


def compute_prediction_errors(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and error metrics per group, over rows with a non-null rent."""
    return scored_df.groupBy(*by).agg(
        F.count("price_diff").alias("rated_rows"), *error_aggregates()
    )


def build_report_summary(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the summary as (metric, value) string rows, using decimals for exact rounding."""
    predicted_rent = F.col("price_preds").cast("decimal(24, 10)")
    mean = F.try_divide(
        F.sum(predicted_rent).cast("decimal(28, 10)"), F.count(predicted_rent)
    )
    stats_df = scored_df.groupBy(*by).agg(
        F.count("*").cast("string").alias("Total Predictions"),
        money(mean).alias("Average Rent"),
        money(F.min("price_preds").cast("decimal(24, 10)")).alias("Min Rent"),
        money(F.max("price_preds").cast("decimal(24, 10)")).alias("Max Rent"),
    )
    return stats_df.unpivot(list(by), None, "metric", "value")


def summarize_deals_by_station(
    scored_df: DataFrame, margin: float = DEAL_MARGIN
) -> DataFrame:
    """Return listing and deal counts, deal share, average saving and the best deal per station."""
    deal_condition = is_deal(margin=margin)
    stats_df = scored_df.groupBy("station").agg(
        F.count("*").alias("listing_count"),
        F.count_if(deal_condition).alias("deal_count"),
        F.avg(F.when(deal_condition, -F.col("price_diff"))).alias("avg_saving"),
        F.min(F.when(deal_condition, F.struct("price_diff", "ingest_seq", "id"))).alias(
            "best"
        ),
    )
    return stats_df.selectExpr(
        "station",
        "listing_count",
        "deal_count",
        "deal_count / listing_count AS deal_share",
        "avg_saving",
        "best.ingest_seq AS best_deal_seq",
        "best.id AS best_deal_id",
    )
