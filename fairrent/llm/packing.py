"""Pack documents into fixed-length training sequences using large-item matching and best fit.

Pieces of equal length are interchangeable, so bin packing is planned on the length histogram,
which has at most ``capacity`` entries regardless of corpus size. Each piece is then assigned a
position from its rank among pieces of the same length. The result equals a single global packing.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.llm.batches import Batches, Columns, map_batches
from fairrent.llm.frames import prepare_lookup
from fairrent.llm.ragged import Ragged, lengths_to_offsets
from fairrent.llm.tokenizing import Vocabulary, encoder_for
from fairrent.operators.ordering import with_row_number
from fairrent.runtime import collect_at_most, create_local_df, materialize_as_parquet


class BinGroup(NamedTuple):
    """A group of ``number`` bins with the same free space and (length, count) contents."""

    number: int
    gap: int
    contents: tuple[tuple[int, int], ...] = ()

    def filled(self, num_bins: int, length: int, per_bin: int = 1) -> Self:
        """Return ``num_bins`` of these bins, each with ``per_bin`` pieces of ``length`` added."""
        return BinGroup(
            num_bins, self.gap - length * per_bin, (*self.contents, (length, per_bin))
        )


class Slot(NamedTuple):
    """A rank range of equal-length pieces and the sequences they are evenly distributed across."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    sequences: int
    first_offset: int


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields one
    piece containing only ``end_id``. Rows are split independently, including duplicate rows and
    rows with a null id.
    """

    def split_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = encoder_for(vocabulary).encode(batch["text"], end_id)
            doc_offsets = lengths_to_offsets(-(-ids.lengths // capacity))
            layout = Ragged(np.arange(doc_offsets[-1]), doc_offsets)
            doc_idx = layout.owners()
            piece_idx = layout.places()
            start = piece_idx * capacity
            pieces = Ragged(
                ids.values, np.append(ids.offsets[doc_idx] + start, len(ids.values))
            )
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, start, pieces.lengths, pieces.to_bytes()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", "text"), split_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    The input requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; all columns
    are passed through. Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``.
    Duplicate rows are packed once per occurrence, and empty input yields no sequences.
    """
    row_struct = F.struct("*").alias("whole")
    indexed = pieces.drop("sequence_id", "offset").select(
        row_struct, F.monotonically_increasing_id()
    )
    materialized = materialize_as_parquet(indexed.toDF("whole", "row"))
    sort_key = F.xxhash64("whole.doc_id", "whole.piece").alias("draw")
    lengths = materialized.select("row", "whole.length", sort_key)

    histogram = collect_at_most(
        lengths.groupBy("length").count(), capacity, "lengths of pieces"
    )
    plan = plan_bins({row["length"]: row["count"] for row in histogram}, capacity)
    ranked = with_row_number(lengths, "rank", order=["draw", "row"], by=["length"])
    assignments = (
        _join_slots(ranked, list(_generate_slots(plan))).withColumn(
            "turn", F.expr("rank - first_rank")
        )
        # Round-robin assignment separates copies of a document, which have adjacent ranks.
        .selectExpr(
            "row",
            "first_sequence + turn % sequences AS sequence_id",
            "first_offset + (turn DIV sequences) * length AS offset",
        )
    )
    return materialized.join(prepare_lookup(assignments), "row").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Build a bin-packing plan from a histogram of piece lengths.

    Each length adds at most three bin groups, so the plan's size depends only on
    ``capacity``.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Pieces must have a length from 1 to {capacity}")
    large_counts = {
        length: n for length, n in histogram.items() if 3 * length > capacity
    }
    plan = sorted(_pair_large_pieces(large_counts, capacity), key=attrgetter("gap"))
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        _place_best_fit(plan, length, histogram[length], capacity)
    return plan


def _pair_large_pieces(remaining: dict[int, int], capacity: int) -> Iterator[BinGroup]:
    """Pair each piece, longest first, with the longest piece that fits in the same bin, if any."""
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        bins = BinGroup(0, capacity).filled(remaining[longest], longest)
        candidates = lengths[: bisect_left(lengths, bins.gap + 1)]
        if candidates[-1:] == [longest] and remaining[longest] == 1:
            candidates.pop()
        if candidates:
            best_fit = candidates[-1]
            num_pairs = (
                remaining[longest] // 2
                if best_fit == longest
                else min(remaining[longest], remaining[best_fit])
            )
            bins = bins.filled(num_pairs, best_fit)
        yield bins
        for length, _ in bins.contents:
            remaining[length] -= bins.number
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]


def _place_best_fit(
    plan: list[BinGroup], length: int, count: int, capacity: int
) -> None:
    """Add equal-length pieces to the best-fitting bins in ``plan``, opening new bins as needed."""
    by_gap = attrgetter("gap")
    while count:
        index = bisect_left(plan, length, key=by_gap)
        has_open_bin = index < len(plan)
        bins = plan.pop(index) if has_open_bin else BinGroup(count, capacity)
        per_bin = min(bins.gap // length, count)
        num_bins = min(bins.number, count // per_bin)
        insort(plan, bins.filled(num_bins, length, per_bin), key=by_gap)
        if has_open_bin and num_bins < bins.number:
            insort(plan, bins._replace(number=bins.number - num_bins), key=by_gap)
        count -= num_bins * per_bin


def _generate_slots(plan: list[BinGroup]) -> Iterator[Slot]:
    """Yield the slots that map each length's rank ranges to sequences."""
    assigned, sequence_id = Counter(), 0
    for bins in plan:
        offset = 0
        for length, per_bin in bins.contents:
            first_rank = assigned[length] + 1
            assigned[length] += bins.number * per_bin
            yield Slot(
                length, first_rank, assigned[length], sequence_id, bins.number, offset
            )
            offset += length * per_bin
        sequence_id += bins.number


def _join_slots(ranked: DataFrame, slots: list[Slot]) -> DataFrame:
    """Join each piece to the slot matching its ``length`` and ``rank`` with a bucketed range join.

    A short, very common length can fill gaps in thousands of bin groups. Its ranks are therefore
    split into as many equal-width buckets as it has slots, and a piece is compared only with the
    slots that overlap its bucket: about two on average.
    """
    piece_counts = {slot.length: slot.last_rank for slot in slots}
    slot_counts = Counter(slot.length for slot in slots)
    strides = {
        length: math.ceil(piece_counts[length] / slot_counts[length])
        for length in piece_counts
    }

    def get_buckets(slot: Slot) -> range:
        stride = strides[slot.length]
        return range(slot.first_rank // stride, slot.last_rank // stride + 1)

    def broadcast_lookup(rows: Iterable[tuple[int, ...]], *columns: str) -> DataFrame:
        records = (dict(zip(columns, row)) for row in rows)
        return F.broadcast(
            create_local_df(
                ranked.sparkSession, records, dict.fromkeys(columns, "long")
            )
        )

    bucketed_slots = ((bucket, *slot) for slot in slots for bucket in get_buckets(slot))
    return (
        ranked.join(broadcast_lookup(strides.items(), "length", "stride"), "length")
        .withColumn("stretch", F.expr("rank DIV stride"))
        .join(
            broadcast_lookup(bucketed_slots, "stretch", *Slot._fields),
            ["length", "stretch"],
        )
        .where("rank BETWEEN first_rank AND last_rank")
    )
