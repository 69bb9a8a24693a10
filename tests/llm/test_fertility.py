import base64
import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from fairrent.llm import fertility, surface
from tests.llm.corpus import documents, make_edge_case_rows, prose, words_of
from tests.support import records


def test_surface_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a b": (2, 2, 0, 0, 0),
        "c a b c": (4, 4, 0, 0, 0),
        "z z z z": (4, 4, 0, 0, 4),
        "é\xa0#\n<b>\n\n\né\xa0#\né\xa0#\r\né\xa0#": (5, 15, 6, 2, 0),
    }
    assert surface.compute_surface_counts(
        documents(spark, expected), keep=[]
    ).collect() == [*expected.values()]


def test_fertility_metrics_match_reference_tokenizer(spark, piece_vocabulary):
    tokenizer = SentencePieceProcessor(model_proto=piece_vocabulary.content)
    scripts = {
        prose(1): "Latin",
        f"to {prose(2, lang='cc')}": "Cyrillic",
        "\U00010348 7": "Other",
    }
    metrics_df = fertility.measure_fertility(
        documents(spark, [*scripts, ""]), [piece_vocabulary]
    )
    *rows, empty_row = records(metrics_df)
    for row, (text, script) in zip(rows, scripts.items()):
        words = words_of(text)
        ids = tokenizer.encode(" ".join(words))
        token_probs = [count / len(ids) for count in Counter(ids).values()]
        assert row["script"] == script
        assert row["chars_per_token"] == pytest.approx(len("".join(words)) / len(ids))
        assert row["letters_per_token"] == pytest.approx(
            sum(map(str.isalpha, text)) / len(ids)
        )
        assert row["fallback_share"] == pytest.approx(
            sum(map(tokenizer.is_byte, ids)) / len(ids)
        )
        assert row["token_entropy"] == pytest.approx(
            -sum(p * math.log2(p) for p in token_probs)
        )
    assert empty_row["chars_per_token"] is empty_row["token_entropy"] is None


def test_quality_thresholds_are_per_language_or_script(
    spark, piece_vocabulary, byte_vocabulary
):
    rng = random.Random(1)
    clean = [(prose(n, 80 + n, lang), lang) for lang in ("bb", "cc") for n in range(60)]
    clean += [(prose("x", lang="cc"), None), (prose("y", lang="bb"), "rare")]
    clean.append(
        (prose("z").translate(str.maketrans("klmrtnpsw", "κλμρτνπσω")), "rare")
    )
    # Synthetic noisy and garbled texts, each mapped to the metric it should fail.
    blobs = (base64.b64encode(rng.randbytes(9)).decode() for _ in range(90))
    noisy = {
        " ".join(blobs): "chars_per_token",
        " | ".join(words_of(prose(3, lang="bb"))): "letters_per_token",
        prose(4, lang="bb").replace("e", "\U00010348"): "fallback_share",
        " ".join(
            "".join(rng.choices(["ung", "ber"], k=6)) for _ in range(90)
        ): "token_entropy",
    }
    texts = [*clean, *((text, "bb") for text in noisy), (next(iter(noisy)), None)]
    rows = [
        {"doc_id": n, "text": text, "lang": lang}
        for n, (text, lang) in enumerate(texts)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    results = records(
        fertility.evaluate_quality(docs_df, [piece_vocabulary, byte_vocabulary])
    )

    assert len(results) == docs_df.count()
    by_id = {row["doc_id"]: row for row in results}
    assert [n for n in range(len(texts)) if by_id[n]["kept"]] == list(range(len(clean)))
    for doc_id, metric in enumerate(
        [*noisy.values(), "chars_per_token"], start=len(clean)
    ):
        assert metric in by_id[doc_id]["outside"] and not by_id[doc_id]["base_failed"]
    assert all(
        by_id[n]["base_failed"] and not by_id[n]["kept"] for n in range(1000, 1009)
    )


def test_evaluate_quality_handles_empty_input(spark, piece_vocabulary):
    assert fertility.evaluate_quality(
        documents(spark, []), [piece_vocabulary]
    ).isEmpty()
