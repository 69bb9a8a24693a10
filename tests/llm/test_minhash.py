import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fairrent.llm import frames
from fairrent.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    reference_connected_components,
    prose,
    words_of,
)
from tests.support import column


def shingles(text, size):
    words = words_of(text, lower=True)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_dedup(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in components.items()
    ]


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def texts():
    """Variants on both sides of the threshold, exact duplicates, a chain, and boundary pairs."""
    base = prose("family", 150)
    corpus = [replace_random_words(base, n % 12, seed=n) for n in range(150)] + [
        base.upper()
    ] * 60
    corpus += [make_numbered_words(3 * n, 3 * n + 40) for n in range(25)]
    corpus += [
        make_numbered_words(0, size, f"p{n}_")
        for n in range(20)
        for size in (81 - n % 2, 101)
    ]
    corpus += [f"{prose('shared', 60)} {prose(n, 40)}" for n in range(40)]
    corpus += ["a b", "A\tb", "b a", "a", " a ", None, None, "", " "]
    random.Random(2).shuffle(corpus)
    return corpus


@pytest.mark.parametrize("size", [2, 5])
def test_duplicate_groups_match_brute_force(spark, texts, size):
    result = find_near_duplicates(documents(spark, texts), MinHash(shingle_words=size))
    assert result.orderBy("doc_id").collect() == brute_force_dedup(texts, size)


@pytest.mark.usefixtures("like_a_cluster")
def test_skew_splitting_and_shuffle_joins_preserve_duplicate_groups(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", 0)
    minhash = MinHash(shingle_words=2, block_signatures=20, block_shingles=2_500)
    result = find_near_duplicates(documents(spark, texts), minhash)
    assert result.orderBy("doc_id").collect() == brute_force_dedup(texts, 2)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("shift", "similarity"), [(10, 0.8), (45, 1 / 3), (90, 0)])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shift, similarity):
    minhash = MinHash(shingle_words=1, bits=bits)
    pairs = [
        make_numbered_words(start, start + 90, f"{n}_")
        for n in range(150)
        for start in (0, shift)
    ]
    signatures = minhash.sketch(pa.array(pairs))[2]
    assert len(signatures[0].as_py()) == 256 * bits // 8
    unpacked = minhash.unpack(signatures)
    assert np.mean(minhash.estimate(unpacked[::2], unpacked[1::2])) == pytest.approx(
        similarity, abs=0.015
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = make_edge_case_rows() + [
        {"doc_id": 7, "text": "ONE"},
        {"doc_id": 7, "text": "one "},
    ]
    rows += [
        {"doc_id": None, "text": "one"},
        {"doc_id": 8, "text": "again and again again"},
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [
        7,
        8,
        None,
        None,
        1050,
        *(n for n in range(1000, 1009) if n != 1003),
    ]
    assert Counter(column(deduped_df, "doc_id")) == Counter(expected_ids)


def test_find_near_duplicates_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
