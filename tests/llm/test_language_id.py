"""Test language identification by its accuracy on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from quotawatch.llm import jobs, language_id
from tests.llm.corpora import (
    SYLLABLES,
    write_data_dir,
    documents,
    generate_text,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from tests.support import sorted_rows

LABELLED_SCHEMA = "lang STRING, text STRING"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, rng.randint(3, 300), lang))
        for lang in SYLLABLES
        for _ in range(80)
    ]
    rows += [rows[0]] * 50 + [(None, "no label"), ("dd", None), ("dd", "12 34")]
    training_df = with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    return language_id.fit_language_model(
        training_df, per_language=60, num_landmarks=45
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        return {
            f" {text} "[n : n + size]
            for size in (1, 2, 3)
            for n in range(len(text) + 2)
        }

    texts = ["banana", "ananas", "été"]
    bits = np.packbits(
        language_id.ngram_presence_matrix([text.upper() for text in texts], 3), axis=1
    )
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(language_id.compute_kernel(bits, bits), expected)


def test_held_out_documents_are_identified(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    result = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 30), "secret" if is_held_out(n) else "aa")
        for n in range(40)
    ]
    data_dir = write_data_dir(
        spark, tmp_path, documents=[*rows, (None, generate_text(rng, 30), None)]
    )
    actual = sorted_rows(
        jobs.document_languages(spark, data_dir), "held_out", "lang_pred"
    )
    assert set(actual) == {(False, "aa"), (True, "aa")}


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    long_text = "0 " * 500_000 + generate_text(rng, 200, "cc")
    rows = [
        (None, generate_text(rng, 20, "bb")),
        (1, None),
        (2, ""),
        (3, "1 + ½ …"),
        (4, long_text),
        (4, long_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, "совсем другой язык")]), "score"
    )
    predictions = sorted_rows(
        language_id.predict_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row[1] for row in predictions[:6]] == [
        "bb",
        "und",
        "und",
        "und",
        "cc",
        "cc",
    ]
    assert [row[2] for row in predictions[1:4]] == [0, 0, 0]
    identified_df = language_id.drop_unidentified(docs, model, min_score=0.4)
    assert identified_df.columns == docs.columns
    assert sorted_rows(identified_df, "doc_id", "score") == [
        (None, "mine"),
        (4, "mine"),
        (4, "mine"),
    ]


def test_predicts_undetermined_without_training_labels(spark):
    model = language_id.fit_language_model(table(spark, [], LABELLED_SCHEMA))
    predictions = language_id.predict_languages(documents(spark, [(1, "words")]), model)
    assert sorted_rows(predictions, "lang_pred", "score") == [("und", 0)]
    assert language_id.predict_languages(documents(spark, []), model).collect() == []
