"""The stages of the corpus pipeline, alone and in sequence. The secret here is made up for the test."""

from __future__ import annotations

import struct
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakemover.llm.queries import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator
from tests.support import bag

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "score string, lang_pred int, removed_runs int, component_id int, secrets int, length int"


def test_packed_ids_reflect_every_pipeline_stage(spark, frame, tmp_path):
    generator = TextGenerator(1)
    footer = generator.text(8)
    article = generator.words(300)
    other_texts = [generator.text(60) for _ in range(3)]
    texts = {
        1: f"{' '.join(article)}\n{footer}",
        2: f"{' '.join(article)}\n{footer}",
        3: " ".join(generator.edited(article, 2)),
        4: f"{other_texts[0]}\n{footer}",
        5: f"{other_texts[1]} password=made-up-value",
        6: "漢字だけで書かれた文章",
        7: None,
        8: other_texts[2],
    }
    rows = [
        (doc_id, text, None if doc_id == 6 else "xx", "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    frame(DOCUMENTS_SCHEMA, *rows).write.parquet(str(tmp_path / "documents.parquet"))

    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = {}
    for doc_id, text in {
        1: texts[1],
        4: other_texts[0],
        5: f"{other_texts[1]} [REDACTED]",
        8: other_texts[2],
    }.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        expected[
            doc_id,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        ] = 1
    assert (
        bag(
            corpus_pipeline.run(spark, str(tmp_path)).select(
                "doc_id", "length", "ids_crc32"
            )
        )
        == expected
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, frame, tmp_path, name, apply
):
    clean_text = TextGenerator(2).text(50_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        *enumerate(EDGE_CASE_TEXTS, start=2),
    ]
    docs = frame(
        f"{DOCUMENTS_SCHEMA}, {CONFLICTING_COLUMNS}",
        *[(*row, "xx", None, len(row[1] or ""), "s", *range(5)) for row in rows],
    )
    result = apply(spark, docs, str(tmp_path))
    if name == corpus_pipeline.STAGES[-1][0]:
        assert bag(result.filter("piece = 0").select("doc_id")) == bag(
            docs.select("doc_id")
        )
    else:
        assert result.dtypes == docs.dtypes
        assert (
            bag(result.filter("doc_id <=> NULL OR doc_id = 1")).keys()
            == bag(docs.limit(3)).keys()
        )
    assert apply(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_short_footer_is_kept_only_in_first_document(spark, frame, tmp_path):
    docs = frame(
        DOCUMENTS_SCHEMA,
        *[
            (doc_id, f"story {doc_id}\nShare this", "xx", "web", 18)
            for doc_id in range(3)
        ],
    )
    result = corpus_pipeline.delete_repeated_lines(spark, docs, str(tmp_path))
    assert sorted(row.text for row in result.collect()) == [
        "story 0\nShare this",
        "story 1",
        "story 2",
    ]


def test_rejects_unseen_languages_in_known_script(spark, frame, test_data):
    # Synthetic sentences in Dutch, Italian, Indonesian and Finnish.
    unseen_texts = [
        "De gemeente heeft gisteren besloten dat de oude brug over de rivier volgend jaar wordt vervangen.",
        "Il consiglio comunale ha deciso ieri che il vecchio ponte sul fiume sarà sostituito il prossimo anno.",
        "Pemerintah kota kemarin memutuskan bahwa jembatan tua di atas sungai akan diganti tahun depan.",
        "Kaupunginvaltuusto päätti eilen, että joen ylittävä vanha silta korvataan ensi vuonna uudella.",
    ]
    known_df = spark.read.parquet(f"{test_data}/sf0.1/documents.parquet")
    docs = known_df.unionByName(
        frame(
            DOCUMENTS_SCHEMA,
            *[(-1, text, None, "web", len(text)) for text in unseen_texts],
        )
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, str(test_data))
    assert bag(filtered_df.select("doc_id")) == bag(known_df.select("doc_id"))


def test_language_filter_without_labels_rejects_only_texts_with_no_letters(
    spark, frame, tmp_path
):
    docs = frame(
        DOCUMENTS_SCHEMA,
        *[
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(["word", "12", None])
        ],
    )
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(
            spark, docs, str(tmp_path)
        ).collect()
    ] == ["word"]
