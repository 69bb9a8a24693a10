"""Row numbers and running totals for large or skewed groups.

A window function sends each group to one task, and a single day can hold a third of a table. To
avoid this skew, rows are range-partitioned first. Each partition is processed independently, and
only one subtotal per partition and group is exchanged between partitions.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairrent.operators.rows import union_by_name
from fairrent.runtime import broadcast_if_small, materialize

# Target partition size: a task can sort and window this many narrow rows without spilling.
SLICE_ROWS = 250_000


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1 in ``order``, which should have no ties.

    The input is shuffled once but, as with any sort, read twice; materialize it first if it is
    expensive to compute.
    """
    keys = [*by, *order]
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Range bounds are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned_df = _checkpoint_partitions(
        sorted_df.withColumns(
            {
                "_run": F.struct(F.spark_partition_id().alias("_slice"), *by),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    runs = partitioned_df.groupBy("_run").agg(
        F.min("_serial").alias("first"), F.count("*").alias("size")
    )
    cumulative_window = Window.partitionBy(*(f"_run.{key}" for key in by)).orderBy(
        "_run._slice"
    )
    first_row_number = F.sum("size").over(cumulative_window) - F.col("size") + 1
    offsets = runs.select("_run", (first_row_number - F.col("first")).alias("_shift"))
    return (
        partitioned_df.join(broadcast_if_small(offsets), "_run")
        .withColumn(name, F.col("_serial") + F.col("_shift"))
        .drop("_run", "_serial", "_shift")
    )


class Total(NamedTuple):
    """A SQL expression to sum, with additional grouping columns in ``per``."""

    amount: str
    per: Sequence[str] = ()


class RangePartitions:
    """A checkpointed DataFrame, range-partitioned on the grouping keys ``by`` and then ``order``.

    Spark sizes partitions by compressed bytes, which can mean millions of rows each. If
    ``row_count`` is given, enough partitions are used to hold about ``SLICE_ROWS`` rows each.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        row_count: int = 0,
    ):
        self._order, self._by = list(order), list(by)
        min_partitions = math.ceil(row_count / SLICE_ROWS)
        if min_partitions > 1:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            partitioned_df = df.repartitionByRange(
                max(min_partitions, parallelism), *by, *order
            )
        else:
            partitioned_df = df.repartitionByRange(*by, *order)
        self._rows = _checkpoint_partitions(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        self._count = self._rows.rdd.getNumPartitions()

    def running_totals(
        self, totals: Mapping[str, Total], where: str = "true"
    ) -> DataFrame:
        """Return the rows matching ``where``, with three extra columns for each named total.

        ``<name>_tied`` sums the amount over the row and its ties, ``<name>_upto`` over those and
        all preceding rows, and ``<name>_total`` over the whole group.
        """
        return self.sliced_totals(totals, where).drop("_slice")

    def sliced_totals(
        self, totals: Mapping[str, Total], where: str = "true"
    ) -> DataFrame:
        """Like ``running_totals``, but keep the partition id ``_slice`` for shuffle-free grouping."""
        df = self._rows.where(where)
        amounts = df.selectExpr(
            "*", *(f"{t.amount} AS _{name}" for name, t in totals.items())
        )
        combined = union_by_name(amounts, self._carried_forward(amounts, totals))
        if self._count > 1:
            combined = combined.repartitionById(self._count, "_slice")

        sums = []
        for name, total in totals.items():
            group_keys = ["_slice", *self._by, *total.per]
            order = ["_carried DESC", *self._order]
            window = _over_clause(group_keys, order)
            sums.append(
                f"sum(_{name}) {_over_clause(group_keys, order, start='CURRENT ROW')} AS {name}_tied"
            )
            sums.append(
                f"first(_{name}_before) {window} + sum(_{name}) {window} AS {name}_upto"
            )
            sums.append(f"first(_{name}_total) {window} AS {name}_total")
        return (
            combined.selectExpr(*df.columns, "_carried", *sums)
            .where("_carried IS NULL")
            .drop("_carried")
        )

    def _carried_forward(
        self, amounts: DataFrame, totals: Mapping[str, Total]
    ) -> DataFrame:
        """Return one offset row per partition and group, with sums over preceding and all partitions."""
        subgroup_keys = dict.fromkeys(
            key for total in totals.values() for key in total.per
        )
        keys = ["_slice", *self._by, *subgroup_keys]
        subtotals = amounts.groupBy(*keys).agg(
            *(F.expr(f"sum(_{n}) AS _{n}") for n in totals)
        )
        sums = []
        for name, total in totals.items():
            group_keys = [*self._by, *total.per]
            preceding_window = _over_clause(group_keys, ["_slice"], end="1 PRECEDING")
            full_window = _over_clause(
                group_keys, ["_slice"], end="UNBOUNDED FOLLOWING"
            )
            sums.append(
                f"coalesce(sum(_{name}) {preceding_window}, 0) AS _{name}_before"
            )
            sums.append(f"sum(_{name}) {full_window} AS _{name}_total")
        return subtotals.selectExpr(*keys, "true AS _carried", *sums)


def _checkpoint_partitions(df: DataFrame) -> DataFrame:
    checkpointed = materialize(df)
    # Checkpointing drops partitioning metadata; restoring it lets small inputs skip all shuffles.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def _over_clause(
    group_keys: Sequence[str],
    order: Sequence[str],
    start: str = "UNBOUNDED PRECEDING",
    end: str = "CURRENT ROW",
) -> str:
    partition = f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
    return f"OVER ({partition} ORDER BY {', '.join(order)} RANGE BETWEEN {start} AND {end})"
