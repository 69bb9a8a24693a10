from collections import Counter
from math import inf, nan

import pandas as pd
import pytest

from fairrent.llm import mixing
from fairrent.runtime import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows, prose, words_of
from tests.support import column, records

TYPES = {
    "doc_id": "long",
    "source": "string",
    "size": "long",
    "quality": "double",
    "key": "string",
}


def run_mix(spark, rows, weights, partitions=2, **options):
    rows_with_ids = [{"doc_id": n, "quality": 1.0} | row for n, row in enumerate(rows)]
    docs_df = create_local_df(
        spark, rows_with_ids, TYPES | {"target": "string"}
    ).repartition(partitions)
    return pd.DataFrame(
        records(mixing.mix(docs_df, weights, **options).orderBy("doc_id"))
    )


def test_caps_targets_and_redistributes_excess(spark):
    counts = {"B": 2, "a": 6, "é": 50, None: 42}
    rows = [
        {"source": name, "size": 10}
        for name, count in counts.items()
        for _ in range(count)
    ]
    result = run_mix(spark, rows, (5, 2, 1)).fillna({"source": "null"})
    source_stats = result.groupby("source").agg(
        {"target": "max", "copies": ["sum", "min", "max"]}
    )
    assert source_stats.to_dict("split")["data"] == [
        [60, 6, 3, 3],
        [180, 18, 3, 3],
        [pytest.approx(760 * 5 / 6), 63, 1, 2],
        [pytest.approx(760 / 6), 13, 0, 1],
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_fractional_epoch_samples_by_quality_regardless_of_partitioning(spark):
    quality_scores = [1.0, 4.0] * 2000 + [None, 0.0, -1.0, nan, inf] * 20
    rows = [
        {"source": "hot", "size": 1 + n % 9, "quality": q}
        for n, q in enumerate(quality_scores)
    ]
    rows += [{"source": "unlisted", "size": 5}, {"source": "hot", "size": None}]
    result = run_mix(spark, rows, {"hot": 1.0}, share=0.1)
    assert result.equals(run_mix(spark, rows, {"hot": 1.0}, partitions=7, share=0.1))
    assert (
        abs((result["size"] * result["copies"]).sum() - 0.1 * result["size"].sum())
        <= 0.5
    )

    sample_counts = Counter(result[result["copies"] > 0]["quality"])
    assert (
        set(sample_counts) == {1.0, 4.0}
        and 3 < sample_counts[4.0] / sample_counts[1.0] < 5
    )
    assert result[result["source"] == "unlisted"]["copies"].tolist() == [0]


def test_skips_oversized_document_for_closest_fit(spark):
    quality_by_size = {900: 1e9, 40: 1.0, 58: 1.0, 2: 1.0}
    rows = [
        {"size": size, "quality": quality} for size, quality in quality_by_size.items()
    ]
    assert run_mix(spark, rows, [1], share=0.06)["copies"].tolist() == [0, 0, 1, 0]


def test_edge_case_rows_are_weighted_mixed_and_repeated(spark):
    rows = make_edge_case_rows() + [
        {"doc_id": 1, "text": prose(1), "source": "a"},
        {"source": "wordless"},
    ]
    weighted_df = mixing.weigh_documents(
        documents(spark, rows), ["doc_id", "source", "size", "a.b"]
    )
    result = mixing.mix(weighted_df, (5, 2, 1))
    by_id = {row["doc_id"]: row for row in records(result)}
    assert sorted(column(result, "size")) == sorted(
        len(words_of(r.get("text"))) for r in rows
    )
    assert (
        by_id[1]["quality"] == 1
        and by_id[1000]["quality"] == by_id[1008]["quality"] == 0.01
    )
    repeated_df = mixing.repeat_documents(result).where("doc_id = 1050")
    assert sorted(column(repeated_df, "epoch")) == [0, 0, 1, 1, 2, 2]


def test_mix_handles_empty_input(spark):
    assert run_mix(spark, [], (5, 2, 1)).empty
