from collections import Counter
from itertools import accumulate, batched, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairrent.llm import packing
from fairrent.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_reference_encoder,
    prose,
    unpack_token_ids,
)
from tests.support import records


def reference_pack(lengths, capacity):
    """Bin-pack one piece at a time, as a reference for the histogram-based planner."""
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if best_fit := next(
            (n for n in large_lengths if n + bins[-1][0] <= capacity), None
        ):
            large_lengths.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30) | st.integers(1, 6), max_size=60))
def test_histogram_plan_matches_reference_packing(lengths):
    plan = packing.plan_bins(Counter(lengths), 30)
    bins = [
        [length for length, count in pattern.contents for _ in range(count)]
        for pattern in plan
        for _ in range(pattern.number)
    ]
    assert sorted(n for items in bins for n in items) == sorted(lengths)
    assert sorted(map(sum, bins)) == sorted(map(sum, reference_pack(lengths, 30)))


def test_plan_size_is_bounded_regardless_of_piece_count():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    plan = packing.plan_bins(histogram, 4096)
    assert len(plan) <= 3 * 4096
    assert sum(pattern.number * pattern.gap for pattern in plan) < 4096


@pytest.mark.parametrize("length", [None, 0, 31])
def test_rejects_invalid_piece_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 30"):
        packing.plan_bins({length: 1}, 30)


@pytest.mark.usefixtures("like_a_cluster")
def test_packs_each_token_exactly_once_into_contiguous_sequences(
    spark, word_vocabulary
):
    rows = [
        {"doc_id": n, "text": prose(n, n * 7 % 150)} for n in range(120)
    ] + make_edge_case_rows()
    rows.append({"doc_id": 2000, "text": "a " * 255})
    pieces_df = packing.split_documents(
        documents(spark, rows), word_vocabulary, 256, end_id=1
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'x' AS offset", "'x' AS row"), 256
    )
    result = records(packed_df.orderBy("sequence_id", "offset"))

    encode = make_reference_encoder(word_vocabulary, 1)
    assert Counter(
        (r["doc_id"], r["piece"], r["start"], *unpack_token_ids(r["ids"]))
        for r in result
    ) == (
        Counter(
            (row["doc_id"], piece_index, 256 * piece_index, *ids)
            for row in rows
            for piece_index, ids in enumerate(batched(encode(row["text"]), 256))
        )
    )
    sequences = records(packing.assemble_sequences(packed_df).orderBy("sequence_id"))
    assert len(sequences) == len(reference_pack([row["length"] for row in result], 256))
    for sequence, (_, pieces) in zip(
        sequences, groupby(result, lambda row: row["sequence_id"])
    ):
        pieces = list(pieces)
        *offsets, size = accumulate(sequence["lengths"], initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and size <= 256
        assert sequence["ids"] == b"".join(piece["ids"] for piece in pieces)


@pytest.mark.usefixtures("like_a_cluster")
def test_high_frequency_length_fills_gaps_of_all_sizes(spark):
    lengths = [*range(33, 64), *range(40, 50), *[1] * 1000]
    pieces_df = create_local_df(
        spark,
        [
            {"doc_id": n, "piece": 0, "length": length}
            for n, length in enumerate(lengths)
        ],
        {"doc_id": "long", "piece": "int", "length": "long"},
    )
    packed_rows = records(
        packing.pack_pieces(pieces_df, 64).orderBy("sequence_id", "offset")
    )
    assert sorted(row["doc_id"] for row in packed_rows) == list(range(len(lengths)))
    sequence_lengths = Counter()
    for row in packed_rows:
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, reference_pack(lengths, 64))
    )


def test_packing_handles_empty_input(spark, word_vocabulary):
    pieces_df = packing.split_documents(
        documents(spark, []), word_vocabulary, 256, end_id=1
    )
    assert packing.assemble_sequences(packing.pack_pieces(pieces_df, 256)).isEmpty()
