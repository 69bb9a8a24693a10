"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit in its target. For the remainder, each
document gets an exponentially distributed key divided by its quality. Taking documents in key order
gives a weighted sample without replacement, and a prefix sum of their sizes locates the cutoff.

The result is one cutoff key per source, so the texts themselves are never sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.functions.hashing import hash_to_uniform
from fairrent.functions.numbers import finite
from fairrent.llm import surface
from fairrent.llm.frames import prepare_lookup
from fairrent.operators.ordering import RangePartitions, Total, with_row_number
from fairrent.runtime import create_local_df, materialize
from fairrent.schema import quoted

Weights = Mapping[str | None, float] | Sequence[float]

MIN_QUALITY = 1e-12


def weigh_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id", "source")
) -> DataFrame:
    """Return the ``keep`` columns, ``size`` in words (0 for null) and ``quality`` from 0 to 1."""
    return surface.compute_surface_counts(docs, keep).select(
        *(quoted(name) for name in keep if name not in ("size", "quality")),
        F.col("n_words").alias("size"),
        surface.quality_weight().alias("quality"),
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times a document is sampled.

    ``docs`` needs ``doc_id``, ``source``, ``size`` and ``quality``, and is scanned twice. A fraction
    ``share`` of the total size is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight. ``weights``
    maps sources to weights (0 if absent), or is a sequence assigned round-robin to the sources in
    code point order, nulls last.

    Documents are never truncated. Any leftover budget goes to the single unsampled document
    closest to it in size, if that brings the source closer to its target.

    A null source is its own group. A null size counts as 0, and documents with missing or
    non-positive quality are sampled last. Rows with equal sampling keys, such as duplicates, are
    included or excluded together. The result is deterministic for the same rows and seed, and
    empty input produces empty output.
    """
    # Wrap the source in a struct to make the join key null-safe.
    group = F.struct("source")
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    key = _sampling_key(seed)
    sizes_by_key = materialize(
        docs.groupBy(group.alias("group"), key.alias("key")).agg(
            F.sum(size).alias("size")
        )
    )
    sources = materialize(
        sizes_by_key.groupBy("group").agg(F.sum("size").alias("source_size"))
    )
    budgets = _allocate_budgets(_with_weight(sources, weights), share, max_epochs)
    sampling_plan = prepare_lookup(
        budgets.join(
            _find_fractional_epoch_cutoffs(sizes_by_key, budgets), "group", "left"
        )
    )

    rows = docs.drop("source_size", "target", "copies")
    rows = rows.select(
        F.struct("*").alias("row"), group.alias("group"), key.alias("key")
    )
    return rows.join(sampling_plan, "group").selectExpr(
        "row.*",
        "source_size",
        "target",
        "epochs + if(key <= last_key OR key = closing_key, 1, 0) AS copies",
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    return mixed.where("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, copies - 1))")
    )


def _sampling_key(seed: int) -> Column:
    quality = F.greatest(finite(F.col("quality").cast("double")), F.lit(MIN_QUALITY))
    return -F.log1p(-hash_to_uniform(["doc_id", "size"], seed)) / quality


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        records = [{"name": name, "weight": weight} for name, weight in weights.items()]
        weights_df = create_local_df(
            sources.sparkSession, records, {"name": "string", "weight": "double"}
        )
        join_condition = F.col("group.source").eqNullSafe(F.col("name"))
        return (
            sources.join(F.broadcast(weights_df), join_condition, "left")
            .drop("name")
            .fillna({"weight": 0})
        )
    weight_array = F.lit([float(weight) for weight in weights])
    ranked = with_row_number(sources, "rank", [F.asc_nulls_last("group.source")])
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") - 1) % len(weights)]
    ).drop("rank")


def _allocate_budgets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute each source's target size, split into full ``epochs`` and a ``remainder``.

    Uses water-filling: the size per unit of weight increases until no more sources reach their cap.
    """
    sources = materialize(sources)
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= cap
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (share * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped
    return (
        sources.select(
            "group",
            "source_size",
            F.least(cap, weight * size_per_weight).alias("target"),
        )
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", F.expr("target - epochs * source_size"))
    )


def _find_fractional_epoch_cutoffs(
    sizes_by_key: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Find each source's last key whose prefix sum fits the remainder, and the key to fill the gap."""
    remainders = prepare_lookup(
        budgets.where("remainder > 0").select("group", "remainder")
    )
    prefix_sums = RangePartitions(sizes_by_key, ["key"], ["group"]).running_totals(
        {"size": Total("size")}
    )
    prefix_sums = materialize(
        prefix_sums.join(remainders, "group").selectExpr(
            "group", "key", "size", "remainder", "size_upto <= remainder AS fits"
        )
    )
    cutoffs = prefix_sums.groupBy("group").agg(
        F.expr("max(key) FILTER (WHERE fits) AS last_key"),
        F.expr("max(remainder) - sum(if(fits, size, 0)) AS gap"),
    )
    closing_key_expr = (
        "min_by(key, (abs(size - gap), key)) FILTER (WHERE NOT fits AND size < 2 * gap)"
    )
    return (
        prefix_sums.join(prepare_lookup(cutoffs), "group")
        .groupBy("group", "last_key")
        .agg(F.expr(closing_key_expr).alias("closing_key"))
    )
