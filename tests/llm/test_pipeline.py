"""End-to-end tests of the corpus pipeline. The email address used here is synthetic."""

from collections import Counter

import corpus_pipeline
from fairrent.runtime import materialize_as_parquet
from tests.llm.corpus import (
    DOCUMENT_TYPES,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_reference_encoder,
    prose,
    unpack_token_ids,
)
from tests.support import records


def test_each_stage_processes_previous_stage_output(spark, word_vocabulary):
    clean_rows = [
        {"doc_id": n, "text": prose(n, 200, lang), "lang": lang, "source": "ab"[n >= 4]}
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    clean_rows[0]["text"] += " ann@example.org"
    near_duplicate = clean_rows[1] | {
        "doc_id": 500,
        "text": replace_random_words(clean_rows[1]["text"], 1, seed=1),
    }
    docs_df = documents(spark, [*clean_rows, near_duplicate, *make_edge_case_rows()])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert not outputs or docs_df.columns == list(DOCUMENT_TYPES)
        docs_df = materialize_as_parquet(stage(spark, docs_df, ""))
        outputs[name] = records(docs_df)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["language_id"] >= Counter([*range(30), 500, 1050, 1050, None])
    assert not id_counts["language_id"].keys() & {1000, 1001, 1002, 1006}
    assert all(row["lang"] for row in outputs["language_id"])
    assert id_counts["language_id"] - id_counts["near_dedup"] == Counter([500, 1050])

    assert id_counts["pii"] == id_counts["near_dedup"]
    texts = {row["doc_id"]: row["text"] for row in outputs["pii"]}
    assert texts[0].endswith(" [EMAIL]") and texts[2] == clean_rows[2]["text"]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["pii"])

    assert [id_counts["mixing"][n] for n in range(4)] == [3] * 4
    assert (
        Counter(row["doc_id"] for row in outputs["packing"] if not row["piece"])
        == id_counts["mixing"]
    )
    packed = [
        unpack_token_ids(row["ids"]) for row in outputs["packing"] if row["doc_id"] == 0
    ]
    assert packed == [make_reference_encoder(word_vocabulary, 1)(texts[0])] * 3


def test_unlabeled_corpus_keeps_all_texts_containing_letters(spark):
    docs_df = documents(spark, [prose(0), prose(1, lang="cc"), None, "", "123 ..."])
    rows = records(corpus_pipeline.keep_known_languages(spark, docs_df, ""))
    assert {row["doc_id"]: row["lang"] for row in rows} == {0: "und", 1: "und"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
