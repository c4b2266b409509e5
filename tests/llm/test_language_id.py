"""Test language identification accuracy on held-out data, and its filters against theoretical false positive rates."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lakemover.llm import queries
from lakemover.llm.language_id import identify_languages, train_filters
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import bag, physical_plan

LABELLED_SCHEMA = "text string, lang string"


def make_synthetic_text(language: int, seed: int, num_words: int) -> str:
    """Generate text in a synthetic language. All languages share an alphabet and differ only in their syllables."""
    syllable_rng = random.Random(language)
    word_rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices("abcdeiklmnorstuяж", k=2)) for _ in range(20)
    ]
    return " ".join(
        "".join(word_rng.choices(syllables, k=word_rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.mark.parametrize("slot_bits", [20, 12])
def test_identifies_languages_with_multi_byte_masks_and_high_filter_load(
    frame, slot_bits
):
    train_rows = [
        (make_synthetic_text(i, 0, 300 + 200 * i), f"l{i}") for i in range(11)
    ]
    filters = train_filters(frame(LABELLED_SCHEMA, *train_rows), slot_bits=slot_bits)
    held_out_df = frame(
        LABELLED_SCHEMA,
        *[
            (make_synthetic_text(i, seed, 60), f"l{i}")
            for i in range(11)
            for seed in range(1, 9)
        ],
    )
    assert (
        identify_languages(held_out_df, filters)
        .filter("lang != lang_pred OR score < 0.6")
        .isEmpty()
    )

    random_hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 100_000)
    assert (filters.lookup(random_hashes, 0) & 1).mean() == pytest.approx(
        filters.false_positive_rates[0], abs=0.01
    )
    unknown_language_text = " ".join(
        chr(0x4E00 + i) + chr(0x6000 + i) for i in range(3000)
    )
    assert filters.predict(pa.array([unknown_language_text]))["score"][0] < 0.1


def test_held_out_accuracy_without_label_leakage(spark, test_data, tmp_path):
    docs_df = spark.read.parquet(f"{test_data}/sf0.01/documents.parquet")
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    masked_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'spoiled', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.language_id(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert "spoiled" not in {row.lang_pred for row in rows}
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_edge_case_texts_ties_and_column_name_collisions(frame):
    filters = train_filters(
        frame(
            LABELLED_SCHEMA,
            ("aa aa", "a"),
            ("bb", "b"),
            ("bb", "c"),
            (None, "d"),
            ("zz", None),
        )
    )
    texts = [
        None,
        "",
        "12 !? ́",
        "AA",
        "bb",
        "bb",
        "zz",
        "aa " * 200_000 + "bb " * 200_001,
    ]
    docs_df = frame(
        "text string, verdict int, score string", *[(text, None, "x") for text in texts]
    )
    predictions_df = identify_languages(docs_df, filters)
    assert predictions_df.columns == [
        *docs_df.columns,
        "lang_pred",
    ] and "Exchange" not in physical_plan(predictions_df)
    expected = {("und", 0): 3, ("a", 1): 1, ("b", 1): 2, ("a", 0): 1, ("b", 0.5): 1}
    assert bag(predictions_df.selectExpr("lang_pred", "round(score, 4)")) == expected


def test_empty_tables(frame):
    empty_filters = train_filters(frame(LABELLED_SCHEMA))
    assert bag(
        identify_languages(frame(DOCS_SCHEMA, (None, "word")), empty_filters)
    ) == {(None, "word", "und", 0): 1}
    assert identify_languages(frame(DOCS_SCHEMA), empty_filters).collect() == []
