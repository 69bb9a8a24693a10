import random

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from fairrent.llm.token_files import (
    TokenDataset,
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_reference_encoder,
    prose,
    unpack_token_ids,
)
from tests.support import records

WIDTH = 100


@pytest.fixture(scope="module")
def written(spark, byte_vocabulary, tmp_path_factory):
    """Write a token dataset and return its directory and the expected documents in ID order.

    One document spans three record batches.
    """
    rows = [
        {"doc_id": 3 * n - 60, "text": prose(n, n)} for n in range(60)
    ] + make_edge_case_rows()
    encode = make_reference_encoder(byte_vocabulary, 0)
    expected = [(row["doc_id"], encode(row["text"])) for row in rows]
    rows.append({"doc_id": 1, "text": "!" + " a" * 1_100_000})
    expected.append((1, [0, *encode(" a")[:1] * 1_100_000, 0]))

    folder = tmp_path_factory.mktemp("tokens") / "data set 100%"
    random.Random(1).shuffle(rows)
    write_token_files(
        documents(spark, rows), str(folder), byte_vocabulary, 0, WIDTH, shards=4
    )
    # Simulate a partial file left behind by a lost executor.
    (folder / "shard-000001-lost.arrow").write_bytes(b"ARROW1")
    return folder, sorted(expected, key=lambda doc: (doc[0] is not None, doc[0]))


def test_documents_round_trip_in_id_order(spark, written):
    folder, expected = written
    rows = records(read_documents(spark, str(folder)).orderBy("start"))
    assert [(row["doc_id"], unpack_token_ids(row["ids"])) for row in rows] == expected
    assert [row["n_tokens"] for row in rows] == [len(ids) for _, ids in expected]
    assert [row["start"] for row in rows] == [0] + [
        r["start"] + r["n_tokens"] for r in rows[:-1]
    ]


def test_random_access_reads_are_zero_copy(spark, written):
    folder, expected = written
    all_tokens = [token for _, ids in expected for token in ids]
    shards = records(read_manifest(spark, str(folder)))
    assert len(shards) == 4
    for shard in shards:
        shard_tokens = all_tokens[shard["first_token"] :][: shard["n_tokens"]]
        with TokenFile(str(folder / shard["file"])) as token_file:
            assert len(token_file) == shard["n_sequences"]
            for index in (len(token_file) - 1, 0, len(token_file) * 2 // 3):
                allocated_before = pa.total_allocated_bytes()
                ids, mask = token_file[index]
                assert (
                    pa.total_allocated_bytes() <= allocated_before
                    and not ids.flags.owndata
                )
                unpadded = shard_tokens[index * WIDTH :][:WIDTH]
                assert ids.tolist() == unpadded + [0] * (WIDTH - len(unpadded))
                assert mask.to_pylist() == [
                    position < len(unpadded) for position in range(WIDTH)
                ]
            with pytest.raises(IndexError):
                token_file[len(token_file)]


def test_empty_dataset_is_written_and_cannot_be_overwritten(
    spark, byte_vocabulary, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), byte_vocabulary, 0)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["more"]), str(tmp_path), byte_vocabulary, 0)


@pytest.mark.parametrize("count", [0, 40])
def test_dataset_supports_random_access_across_shards(
    spark, byte_vocabulary, tmp_path, count
):
    rows = [{"doc_id": n, "text": prose(n, 30)} for n in range(count)]
    folder = str(tmp_path / "tokens")
    write_token_files(documents(spark, rows), folder, byte_vocabulary, 0, 32, shards=5)
    with TokenDataset(folder, max_open=2) as dataset:
        read_order = sorted(range(len(dataset)), key=lambda index: index % 7)
        sequences = {index: dataset[index] for index in read_order}
        with pytest.raises(IndexError):
            dataset[len(dataset)]
    unpadded = [
        ids[: mask.true_count].tolist() for _, (ids, mask) in sorted(sequences.items())
    ]
    encode = make_reference_encoder(byte_vocabulary, 0)
    assert sum(unpadded, []) == sum((encode(row["text"]) for row in rows), [])
