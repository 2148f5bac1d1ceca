"""Test language identification on held-out data and against a word-by-word reference scorer."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest
import regex
from pyspark.sql.functions import xxhash64

from shoptrail.llm import queries
from shoptrail.llm.language import LanguageIdentifier, train_language_id_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sample_data_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

LABELLED_SCHEMA = "lang STRING, text STRING"

# Synthetic training sentences.
SENTENCES = [
    ("en", "The cat is sleeping in the garden, and the dog is barking."),
    ("de", "Die Katze schläft in dem Garten, und die Zeitung liegt davor."),
    ("el", "Η γάτα κοιμάται—στον κήπο."),
]


def split_words(text: str | None) -> list[str]:
    lowered = "".join(character.lower()[0] for character in text or "")
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", lowered)


def features(word: str, size: int) -> list[str]:
    padded = f" {word} "
    ngrams = (padded[start : start + size] for start in range(len(padded) - size + 1))
    return [ngram for ngram in ngrams if ngram != " "] if size else [word]


def by_hand(text: str | None) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for lang, sentence in SENTENCES:
        for size in range(6):
            counts[lang, size].update(
                feature
                for word in split_words(sentence)
                for feature in features(word, size)
            )
    scores = dict.fromkeys(sorted(lang for lang, _ in SENTENCES), 0.0)
    for word, word_count in Counter(split_words(text)).items():
        for size in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, size)
                if any(counts[lang, size][feature] for lang in scores)
            ]:
                for lang in scores:
                    probs = (
                        counts[lang, size][feature] / counts[lang, size].total() or 1e-7
                        for feature in known_features
                    )
                    scores[lang] += (
                        word_count * sum(map(math.log10, probs)) / len(known_features)
                    )
                break
    if not split_words(text):
        return "und", 0.0
    best_lang = max(scores, key=scores.get)
    temperature = math.sqrt(len(split_words(text)))
    if not any(scores.values()):
        return best_lang, 0.0
    return best_lang, 1 / sum(
        10 ** ((score - scores[best_lang]) / temperature) for score in scores.values()
    )


def predict_text_languages(spark, training_data, texts) -> list[tuple]:
    training_data = with_conflicting_columns(
        make_df(spark, training_data, LABELLED_SCHEMA), "count draw word size"
    )
    identifier = LanguageIdentifier.load(train_language_id_model(training_data))
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", identifier.predict("text").alias("guess")
    )
    return [prediction for _, prediction in collect_sorted_rows(predictions_df)]


def test_identifies_language_of_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows("documents")
        if split_words(row["text"])
    }
    rows = collect_sorted_rows(queries.document_languages(spark, sample_data_dir()))
    is_correct = [
        labels.get(doc_id, "und") == lang
        for doc_id, held_out, lang, _ in rows
        if held_out
    ]
    assert len(rows) == 1000 and 200 < len(is_correct) < 300
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert all(0 <= score <= 1 for *_, score in rows)


def test_prefers_known_words_and_backs_off_to_character_ngrams(spark):
    texts = [
        "in",
        "KATZE",
        "barking,sleeping",
        "walking",
        "Übung",
        "ΓΆΤΕΣ",
        "点击",
        "́",
        *EDGE_CASE_TEXTS,
    ]
    predictions = predict_text_languages(
        spark, [*SENTENCES, (None, "no label"), ("fr", None)], texts
    )
    assert [lang for lang, _ in predictions[1:8]] == [
        "de",
        "en",
        "en",
        "de",
        "el",
        "de",
        "und",
    ]
    assert_same_rows(list(enumerate(predictions)), list(enumerate(map(by_hand, texts))))


def test_unknown_script_scores_zero_with_single_language_model(spark):
    assert predict_text_languages(spark, SENTENCES[:1], ["the cat", "点击"]) == [
        ("en", 1.0),
        ("en", 0.0),
    ]


def test_predicts_undetermined_without_training_data(spark):
    assert predict_text_languages(spark, [], ["word", None]) == [("und", 0.0)] * 2
    assert predict_text_languages(spark, SENTENCES, []) == []


def test_enforces_training_sample_and_model_size_limits(spark):
    rows = [("en", "a" * size) for size in range(1, 300)] + [("de", "ja")] * 300
    model_df = train_language_id_model(
        make_df(spark, rows, LABELLED_SCHEMA),
        documents_per_language=20,
        longest_ngram=1,
    )
    assert collect_sorted_rows(model_df.filter("size = 0").groupBy("lang").count()) == [
        ("de", 1),
        ("en", 20),
    ]
    with pytest.raises(ValueError, match="features"):
        LanguageIdentifier.load(model_df, max_features=5)


def test_downsamples_frequent_language_by_smallest_text_hashes(spark):
    words = ["".join(letters) for letters in product("abcdefgh", repeat=4)]
    labelled_df = make_df(
        spark, [("en", word) for word in words * 2] + [("de", "ja")], LABELLED_SCHEMA
    )
    expected_sample_df = (
        labelled_df.filter("lang = 'en'")
        .distinct()
        .orderBy(xxhash64("text"))
        .limit(100)
    )
    model_df = train_language_id_model(
        labelled_df, documents_per_language=100, longest_ngram=1
    )
    word_features = collect_sorted_rows(
        model_df.filter("size = 0").select("lang", "feature")
    )
    assert word_features == [("de", "ja"), *collect_sorted_rows(expected_sample_df)]
