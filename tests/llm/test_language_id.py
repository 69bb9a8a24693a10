import math
import random
import string
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pyarrow as pa
import pytest

from fairrent.llm import language_id
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, prose
from tests.support import column, records

TRAINING = [
    {"doc_id": n, "text": prose(n, 30, lang), "lang": lang}
    for n, lang in enumerate(list(SYLLABLES) * 12)
]
LEVELS = (0, 5, 4, 3, 2, 1)


def features(word, level):
    padded = f" {word} " if level > 1 else word
    return (
        [padded[i : i + level] for i in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def plain_prediction(text):
    """Predict the language and score with a word-by-word reference n-gram backoff."""
    counts = defaultdict(Counter)
    for row in TRAINING:
        for word, level in product(row["text"].split(), LEVELS):
            counts[row["lang"], level].update(features(word, level))
    unseen_prob = (
        min(min(table.values()) / table.total() for table in counts.values()) / 10
    )

    total_scores = Counter()
    posterior_sums = Counter()
    for word in text.split():
        for level in LEVELS:
            tables = {lang: counts[lang, level] for lang in SYLLABLES}
            if known_features := [
                f for f in features(word, level) if any(f in t for t in tables.values())
            ]:
                break
        else:
            continue
        scores = {
            lang: fmean(
                math.log10(table[f] / table.total() or unseen_prob)
                for f in known_features
            )
            for lang, table in tables.items()
        }
        total_scores.update(scores)
        for lang, lang_score in scores.items():
            posterior_sums[lang] += 1 / sum(
                10 ** (score - lang_score) for score in scores.values()
            )
    best_lang = max(total_scores, key=total_scores.get)
    return best_lang, posterior_sums[best_lang] / len(text.split())


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        {"doc_id": 99, "text": "qqq", "lang": None},
        {"doc_id": 98, "lang": "dd"},
    ]
    return language_id.fit_language_model(documents(spark, TRAINING + ignored_rows))


def test_scores_match_reference_backoff(model):
    texts = [
        "ka",
        "kalomiratunepa",
        "kasch ung",
        "qiq",
        "qqq ka sch",
        "дани lo",
        "zerkakeitlo",
    ]
    labels, scores = model.predict(
        pa.array([f"({text.upper()})! 42" for text in texts])
    )
    expected = list(map(plain_prediction, texts))
    assert list(labels) == [label for label, _ in expected]
    assert list(scores) == pytest.approx([score for _, score in expected], rel=1e-4)


def test_small_model_fit_on_sample_classifies_unseen_documents(spark):
    small_model = language_id.fit_language_model(
        documents(spark, TRAINING), sample_size=6, max_features=400
    )
    assert len(small_model.features) <= 400
    expected = list(SYLLABLES) * 20
    unseen_rows = [
        {"text": prose(f"new{n}", 8, lang), "lang": "bb"}
        for n, lang in enumerate(expected)
    ]
    assert (
        column(
            language_id.identify_languages(documents(spark, unseen_rows), small_model),
            "lang_pred",
        )
        == expected
    )


def random_words(seed, count):
    """Generate random words with little overlap in their higher-order n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(count)]


def test_retains_all_features_with_many_languages(spark):
    words_by_lang = {f"l{n}": random_words(n, 5_000) for n in range(12)}
    rows = [
        {"doc_id": 1, "text": " ".join(words), "lang": lang}
        for lang, words in words_by_lang.items()
    ]
    large_model = language_id.fit_language_model(documents(spark, rows))
    assert sum(len(indices) for indices, _ in large_model.gains.values()) > 1_000_000
    for lang, words in words_by_lang.items():
        expected = {
            (level, f)
            for word, level in product(words, LEVELS)
            for f in features(word, level)
        }
        assert len(large_model.gains[lang][0]) == len(expected)


def test_max_features_is_split_evenly_across_languages(spark):
    large_vocab_row = {
        "doc_id": 99,
        "text": " ".join(random_words(0, 2_000)),
        "lang": "dd",
    }
    small_model = language_id.fit_language_model(
        documents(spark, [*TRAINING, large_vocab_row]), max_features=400
    )
    assert [len(indices) for indices, _ in small_model.gains.values()] == [100] * 4


def test_identifies_and_filters_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [*make_edge_case_rows(), {"doc_id": 1, "text": "南向き"}]
    )
    rows = records(language_id.identify_languages(docs_df, model, keep=docs_df.columns))
    assert len(rows) == docs_df.count() and all(0 <= row["score"] <= 1 for row in rows)
    undetermined_ids = [row["doc_id"] for row in rows if row["lang_pred"] == "und"]
    assert undetermined_ids == [1000, 1001, 1002, 1006]
    id_counts = Counter(
        column(language_id.filter_by_language_score(docs_df, model), "doc_id")
    )
    assert (id_counts[1050], id_counts[None], id_counts[1], id_counts[1006]) == (
        2,
        1,
        0,
        0,
    )


@pytest.mark.parametrize("languages", [1, 2])
def test_rejects_unknown_script_with_few_training_languages(spark, languages):
    known_langs = list(SYLLABLES)[:languages]
    train_df = documents(spark, [row for row in TRAINING if row["lang"] in known_langs])
    known_lang_text = prose("new", 8, known_langs[0])
    texts = [known_lang_text, "南向き 角部屋", "南向き " * 20 + known_lang_text]
    docs_df = documents(
        spark, [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    )
    filtered_df = language_id.filter_by_language_score(
        docs_df, language_id.fit_language_model(train_df)
    )
    assert column(filtered_df, "doc_id") == [0]


def test_breaks_language_ties_alphabetically(spark):
    tied_rows = [
        {"doc_id": n, "text": "same words", "lang": lang} for n, lang in enumerate("ba")
    ]
    labels, scores = language_id.fit_language_model(
        documents(spark, tied_rows)
    ).predict(pa.array(["same"]))
    assert (labels[0], scores[0]) == ("a", 0.5)


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = language_id.fit_language_model(documents(spark, []))
    assert language_id.identify_languages(
        documents(spark, ["ka lo"]), empty_model
    ).collect() == [(0, "und", 0)]
    assert language_id.identify_languages(documents(spark, []), empty_model).isEmpty()
