"""Check full-table queries on sample data against SQL, reference code and held-out labels."""

import hashlib
import math
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, batched

import numpy as np
import pandas as pd
import pytest

from fairrent.llm import queries, queries_sql
from tests.llm.corpus import make_reference_encoder, words_of
from tests.llm.test_pii import plain_spans
from tests.support import assert_same_rows, run_sql, selected_tests


@pytest.fixture(scope="module")
def started(request, spark, small_tables):
    """Run the selected tests' queries concurrently. Each test must be named ``test_<query>``."""

    def run_query(name):
        df = getattr(queries, name)(spark, small_tables)
        return df.toArrow().to_pandas().sort_values(df.columns[:2], ignore_index=True)

    query_names = [test.name.removeprefix("test_") for test in selected_tests(request)]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {f"test_{name}": pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started):
    return started[request.node.name].result()


@pytest.fixture(scope="module")
def docs(small_tables):
    docs_pdf = pd.read_parquet(f"{small_tables}/documents.parquet")
    return docs_pdf.sort_values("doc_id", ignore_index=True)


def assert_leading_columns_match(result, expected):
    assert_same_rows(result.iloc[:, : len(expected[0])].to_dict("records"), expected)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_lattice_likelihoods(result, docs, small_tables):
    folds = ", ".join(
        f"({n}, {zlib.crc32(str(n).encode()) % 7 == 2})" for n in docs["doc_id"]
    )
    statement = f"CREATE VIEW folds (doc_id, held_out) AS VALUES {folds};"
    assert_leading_columns_match(
        result, run_sql(small_tables, statement + queries_sql.WORD_LIKELIHOODS)
    )
    assert (result["score"] < 0).all() and result["score"].corr(
        result["base_score"]
    ) > 0.9


def test_source_mix(result, docs):
    assert list(result["size"]) == [len(words_of(text)) for text in docs["text"]]
    assert (result["taken"] <= 3 * result["size"]).all()
    by_source = result.groupby(docs["source"])
    assert by_source["source_size"].max().equals(by_source["size"].sum())
    assert by_source["target"].max().sum() == pytest.approx(result["size"].sum())
    target_error = (by_source["taken"].sum() - by_source["target"].max()).abs()
    assert (target_error <= by_source["size"].max() / 2).all()


def test_packed_pieces(result, docs, word_vocabulary):
    encoded = map(make_reference_encoder(word_vocabulary, 1), docs["text"])
    chunks = [chunk for ids in encoded for chunk in batched(ids, 4096)]
    assert list(result["ids_crc32"]) == list(map(checksum, chunks))
    assert (result["offset"] + result["length"]).max() <= 4096
    assert (
        result["sequence_id"].nunique() <= math.ceil(result["length"].sum() / 4096) + 1
    )


def test_stored_tokens(result, docs, byte_vocabulary):
    encoded = list(map(make_reference_encoder(byte_vocabulary, 0), docs["text"]))
    assert list(result["ids_crc32"]) == list(map(checksum, encoded))
    assert list(result["start"] + result["n_tokens"]) == list(
        accumulate(map(len, encoded))
    )


def test_personal_data(result, docs):
    for row, text in zip(result.itertuples(), docs["text"], strict=True):
        spans = plain_spans(text)
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(serialized) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, text))


def test_quality_verdicts(result, small_tables):
    assert_leading_columns_match(
        result, run_sql(small_tables, queries_sql.SURFACE_COUNTS)
    )
    labeled_pdf = result[~result["base_failed"]].merge(
        pd.read_parquet(f"{small_tables}/labels.parquet")
    )
    pass_rates = labeled_pdf.groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.5


def test_embedding_duplicates(result, small_tables):
    assert_leading_columns_match(
        result, run_sql(small_tables, queries_sql.EMBEDDING_DUPLICATES)
    )


def test_text_duplicates(result, small_tables):
    assert_leading_columns_match(
        result, run_sql(small_tables, queries_sql.TEXT_DUPLICATES)
    )
    assert not result["kept"].all()


def test_predicted_languages(result, docs):
    assert list(result["held_out"]) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in docs["doc_id"]
    ]
    assert (result["lang_pred"] == docs["lang"])[result["held_out"]].mean() > 0.95
