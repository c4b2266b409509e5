"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the document schema and update `n_chars` when the text changes. The first stage drops null and empty
texts, but every stage accepts them, as well as null ids, duplicate rows, extra columns and empty input.
See the underlying operators for how each case is handled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemover.llm.columns import PassthroughColumns, has_word
from lakemover.llm.jaccard_join import drop_near_duplicates
from lakemover.llm.language_id import identify_languages, train_filters
from lakemover.llm.line_dedup import remove_repeated_lines
from lakemover.llm.queries import packing_plan, read_corpus_table
from lakemover.llm.secret_scan import redact_secrets
from lakemover.operators.frames import stage_with_cleanup

# Minimum fraction of a document's n-grams that the best-matching corpus language must recognize.
MIN_LANGUAGE_SCORE = 0.4

# A shared alphabet alone gives about half the score, so a document must also reach this fraction of its language's
# mean holdout score. Short texts have higher variance, so the threshold is lowered by tolerance / sqrt(length).
MIN_TYPICAL_SCORE_RATIO = 0.75
SHORT_TEXT_TOLERANCE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no known language.

    Texts with no letters are always dropped. If there are no labels to train on, all other documents are kept.
    """
    passthrough = PassthroughColumns(docs, "text")
    filters = train_filters(docs)
    is_accepted = (
        F.col("score") >= _language_score_threshold(docs)
        if filters.languages
        else F.col("text").rlike(r"\p{L}")
    )
    return passthrough.restore(
        identify_languages(passthrough.rows, filters).filter(is_accepted)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents this leaves with no words."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    deduplicated_df = remove_repeated_lines(passthrough.rows).filter(
        (F.size("removed_runs") == 0) | has_word(F.col("text"))
    )
    return _update_char_count(passthrough.restore(deduplicated_df))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, without dropping any documents."""
    return _update_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4096-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("secret_scan", blank_out_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, writing each stage's output to the shared folder as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    staged = None
    for _, stage_fn in STAGES:
        previous = staged
        staged = stage_with_cleanup(partial(stage_fn, spark, docs, sf_dir))
        docs = staged.rows
        if previous:
            previous.discard()
    return docs


def _language_score_threshold(docs: DataFrame) -> Column:
    """Return the minimum score for each `text` and `lang_pred`, calibrated on a 20% holdout of labelled texts."""
    labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna()
    is_holdout = F.xxhash64("text") % 5 == 0
    predictions_df = identify_languages(
        labelled_df.filter(is_holdout), train_filters(labelled_df.filter(~is_holdout))
    )
    mean_scores = (
        predictions_df.filter("lang = lang_pred")
        .groupBy("lang")
        .agg(F.round(F.avg("score"), 3))
        .collect()
    )
    typical_score = F.coalesce(
        *[F.when(F.col("lang_pred") == lang, mean) for lang, mean in mean_scores],
        F.lit(0.0),
    )
    tolerance = SHORT_TEXT_TOLERANCE / F.sqrt(F.greatest(F.length("text"), F.lit(1)))
    return F.greatest(
        MIN_TYPICAL_SCORE_RATIO * typical_score - tolerance, F.lit(MIN_LANGUAGE_SCORE)
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
