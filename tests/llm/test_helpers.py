import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairrent.llm import tokenizing
from fairrent.llm.batches import map_tiles
from fairrent.llm.components import connected_components
from fairrent.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from fairrent.llm.tokenizing import TextEncoder, Vocabulary
from fairrent.llm.words import split_words
from fairrent.runtime import create_local_df
from tests import support
from tests.llm.corpus import (
    reference_connected_components,
    make_reference_encoder,
    prose,
    words_of,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab Z's1.!   \n\n\t\r\x0b\x1c\x85\xa0  　é́Σ南", max_size=24
)
BATCH_STRATEGY = st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, max_size=6)
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(BATCH_STRATEGY)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    decoded = [words.vocabulary.take(codes).to_pylist() for codes in words.codes]
    assert decoded == [words_of(text, lower=True) for text in texts]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2_000)
    vocabulary = Vocabulary.load(name)
    encoder = TextEncoder(vocabulary)
    reference_encode = make_reference_encoder(vocabulary, 7)

    @HYPOTHESIS_SETTINGS
    @given(BATCH_STRATEGY)
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()), 7)
        assert [ids.tolist() for ids in encoded] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_encodes_full_text_when_tokenizer_does_not_support_chunking(byte_vocabulary):
    config = json.loads(byte_vocabulary.content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary("prefixed.json", json.dumps(config).encode())
    text = prose(1)
    encoded = TextEncoder(vocabulary).encode(pa.array([text]), 0)
    assert encoded.values.tolist() == make_reference_encoder(vocabulary, 0)(text)


def test_tiles_stay_intact_across_arrow_batches(spark):
    def get_tile_sizes(batch, tiles):
        yield [[tile.stop - tile.start for tile in tiles]]

    df = spark.range(100).selectExpr("floor(sqrt(id)) AS tile")
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        sizes = support.column(
            map_tiles(df, ["tile"], get_tile_sizes, "size long"), "size"
        )
    assert sorted(sizes) == list(range(1, 20, 2))


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 160)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges * 2], {"a": "long", "b": "long"}
    )
    expected = reference_connected_components(range(-50, 501), edges)
    actual = dict(connected_components(edges_df, links_per_task).collect())
    assert actual == {
        node: min_id for node, min_id in expected.items() if node != min_id
    }
