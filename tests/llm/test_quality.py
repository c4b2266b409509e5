"""Test quality counts against a Python reference, and the label model against known accuracies and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakemover.llm.quality import (
    BAD,
    DEFAULT_RULES,
    GOOD,
    Rule,
    fit_label_model,
    score_quality,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator, split_words
from tests.support import bag, physical_plan

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_counts_match_reference_on_edge_case_long_and_duplicate_rows(frame):
    generator = TextGenerator(1)
    fragments = [
        "a",
        "b",
        "ab",
        "A",
        "#",
        "<é>",
        "😀&",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = [
        "".join(generator.choices(fragments, k=generator.randrange(300)))
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        f"x y z {generator.text(100_000)} x y z",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    scored_df = score_quality(
        frame(f"{DOCS_SCHEMA}, words int, kept int", *[(*row, 1, None) for row in rows])
    )
    assert bag(scored_df.select("doc_id", *BASE_COLUMNS)) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )
    assert scored_df.filter(
        "base_failed AND kept OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()
    assert "Python" not in physical_plan(scored_df)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.85, 0.7, 0.55]

    def simulate_votes(label):
        return tuple(
            (label if rng.random() < accuracy else -label) * (rng.random() < 0.9)
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(
            simulate_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(30_000)
        ),
        5,
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_predictions_match_held_out_labels_despite_noisy_rule(spark, test_data):
    docs, labels = (
        spark.read.parquet(f"{test_data}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    noisy_rule = Rule("guessing", bad="n_words % 2 = 0", good="true")
    scored_df = (
        score_quality(docs, [*DEFAULT_RULES, noisy_rule])
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    keep_rates = dict(
        scored_df.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_high_quality_corpus_is_kept(spark, test_data):
    docs, labels = (
        spark.read.parquet(f"{test_data}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    ).filter("NOT base_failed")
    assert scored_df.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.98


def test_empty_table(frame):
    assert score_quality(frame(DOCS_SCHEMA)).collect() == []
