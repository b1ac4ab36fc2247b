"""Test the forward algorithm against enumeration, and language ID accuracy on held-out data."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support.comparison import collect_sorted_rows
from tillsight.llm import queries
from tillsight.llm.kernels.lattice import Lattice, PieceTrie
from tillsight.llm.language import fit_language_model

PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"abab"]


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"abab", b"aababbab", b"bb"]
    probs = np.array([0.3, 0.2, 0.1, 0.15, 0.05, 0.2])
    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    scores = np.log(probs)[lattice.piece]
    likelihoods = [
        sum(probs[path].prod() for path in segmentations(word)) for word in words
    ]
    assert lattice.log_likelihoods(scores) == pytest.approx(
        [math.log(p) for p in likelihoods]
    )

    counts = np.zeros(len(PIECES))
    for word, likelihood in zip(words, likelihoods):
        for path in segmentations(word):
            np.add.at(counts, path, probs[path].prod() / likelihood)
    assert np.bincount(lattice.piece, lattice.arc_posteriors(scores)) == pytest.approx(
        counts
    )


def test_accuracy_on_held_out_documents(spark, medium_data):
    labels = dict(
        collect_sorted_rows(queries.read_corpus(spark, medium_data), "doc_id", "lang")
    )
    rows = queries.language_id(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert len(rows) == len(labels)


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark):
    alphabets = {"greek": "αβγδεζ", "latin": "abcdef"}
    examples = [
        (n, prose(n, 30, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(20)
    ]
    model = fit_language_model(
        documents(spark, [*examples, (50, "abc", None), (51, None, "silent")])
    )
    assert model.languages == ["greek", "latin"]

    mostly_greek = (
        f"{prose(1, 2000, 'abcdef')} {prose(2, 60_000, 'αβγδεζ').replace(' ', '')}"
    )
    df = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "one", mostly_greek]]
    )
    rows = model.predict(with_conflicting_columns(df)).collect()
    for row in rows:
        has_letter = bool(regex.search(r"\p{L}", row.text or ""))
        assert (row.lang_pred != "und", 0.5 <= row.score <= 1) == (
            has_letter,
            has_letter,
        )
    assert (rows[-1].lang_pred, rows[-1].key) == ("greek", "mine")


def test_model_without_training_data_predicts_undetermined(spark):
    predictions_df = fit_language_model(documents(spark, [])).predict(
        documents(spark, [(1, "words")])
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
