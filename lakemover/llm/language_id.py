"""Language identification using bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters are stored together, with one bit
per language in each slot, so three probes and an AND give the bitmask of all languages that contain an
n-gram. A text's hits are counted per language and corrected for each filter's false positive rate,
and the language with the highest score is predicted.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.llm.arrays import splitmix64_mix, lengths_to_offsets
from lakemover.llm.columns import PassthroughColumns, text_or_empty
from lakemover.llm.tasks import Columns, make_block_udf, map_blocks
from lakemover.llm.words import EncodedWords
from lakemover.operators.frames import create_local_dataframe, stage

UNDETERMINED = "und"
LONGEST_NGRAM = 4

# With at most 2^21 slots, this caps the model size at 64 MB.
MAX_LANGUAGES = 256

# Bit offsets of the three probes within an n-gram's hash.
_PROBE_SHIFTS = (0, 21, 42)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, in descending order of training data size.

    Bit `i % 8` of `masks[i // 8, slot]` belongs to `languages[i]`.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def lookup(self, ngrams: np.ndarray, byte_index: int) -> np.ndarray:
        """Return, for each n-gram, one byte of the bitmask of languages whose filters contain it."""
        masks = self.masks[byte_index]
        slot_mask = self.masks.shape[1] - 1
        return np.bitwise_and.reduce(
            [masks[(ngrams >> shift) & slot_mask] for shift in _PROBE_SHIFTS]
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's top-scoring language and its n-gram hit rate, corrected for false positives."""
        words = EncodedWords.split(texts)
        ngrams, ngram_word_ids, letter_word_ids = _extract_ngrams(words)

        def count_per_text(word_ids: np.ndarray) -> np.ndarray:
            counts_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
            return np.diff(
                lengths_to_offsets(counts_per_word[words.codes])[words.offsets]
            )

        totals = np.maximum(count_per_text(ngram_word_ids), 1)
        has_letter = count_per_text(letter_word_ids) > 0
        best_lang = np.full(len(texts), len(self.languages))
        scores = np.full(len(texts), -np.inf)
        for lang_index, false_positive_rate in enumerate(self.false_positive_rates):
            if lang_index % 8 == 0:
                hit_masks = self.lookup(ngrams, lang_index // 8)
            hits = count_per_text(ngram_word_ids[hit_masks & (1 << lang_index % 8) > 0])
            hit_rate = (hits / totals - false_positive_rate) / max(
                1 - false_positive_rate, sys.float_info.epsilon
            )
            is_better = has_letter & (hit_rate > scores)
            best_lang[is_better], scores[is_better] = lang_index, hit_rate[is_better]
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_lang),
            "score": scores.clip(0, 1),
        }


def train_filters(
    labelled_docs: DataFrame, min_frequency: float = 1e-5, slot_bits: int = 20
) -> LanguageFilters:
    """Train Bloom filters on the full `text` of every row with a non-null `lang`, including duplicate rows.

    An n-gram is added to a language's filter if its relative frequency there is at least `min_frequency`. This
    excludes occasional foreign words and caps each filter at `1 / min_frequency` entries for any corpus size.
    """
    if not 6 <= slot_bits <= _PROBE_SHIFTS[1]:
        raise ValueError(f"slot_bits must be from 6 to {_PROBE_SHIFTS[1]}")
    examples = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna(subset=["lang"])
    partial_counts = map_blocks(
        examples, _count_ngrams, "lang string, ngram long, uses long"
    )
    counts = stage(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses"))
    )
    totals = (
        counts.rows.groupBy("lang")
        .agg(F.sum("uses").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    languages = [
        (lang_index, *row)
        for lang_index, row in enumerate(totals.take(MAX_LANGUAGES + 1))
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    n_slots = 1 << slot_bits
    probes = F.array(
        *[
            F.shiftright("ngram", shift).bitwiseAND(n_slots - 1)
            for shift in _PROBE_SHIFTS
        ]
    )
    lang_lookup = create_local_dataframe(
        labelled_docs.sparkSession, languages, "number int, lang string, total long"
    )
    bitset_words = (
        counts.rows.join(F.broadcast(lang_lookup), "lang")
        .filter(F.col("uses") >= F.col("total") * min_frequency)
        .select("number", F.explode(probes).alias("slot"))
        .groupBy("number", F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )
    counts.discard()

    filters = np.zeros((len(languages), n_slots // 64), "<i8")
    filters[bitset_words["number"].to_numpy(), bitset_words["word"].to_numpy()] = (
        bitset_words["bits"].to_numpy()
    )
    masks = np.zeros((-(-len(languages) // 8), n_slots), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_index, bitset in enumerate(filters):
        bits = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        masks[lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = bits.mean()
    return LanguageFilters(
        tuple(lang for _, lang, _ in languages),
        masks,
        fill_ratios ** len(_PROBE_SHIFTS),
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) to every row, based only on its full `text`, without a shuffle.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model has no languages.
    Ties are broken by most training text, then by language name ascending. Duplicate rows are kept, other
    columns pass through, nulls included, and existing columns with the output names are overwritten.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    predict_udf = make_block_udf(
        docs.sparkSession,
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
    )
    passthrough = PassthroughColumns(docs, "text")
    predictions = passthrough.rows.withColumn("verdict", predict_udf(text_or_empty()))
    return passthrough.restore(
        predictions, lang_pred=F.col("verdict.lang_pred"), score=F.col("verdict.score")
    )


def _count_ngrams(examples: pa.RecordBatch) -> Iterator[Columns]:
    for lang in examples["lang"].unique():
        words = EncodedWords.split(
            examples["text"].filter(pc.equal(examples["lang"], lang))
        )
        ngrams, ngram_word_ids, _ = _extract_ngrams(words)
        encoded = pa.array(ngrams).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), np.bincount(words.codes)[ngram_word_ids]
        ).astype(np.int64)
        yield {
            "lang": pa.repeat(lang, len(counts)),
            "ngram": encoded.dictionary,
            "uses": counts,
        }


def _extract_ngrams(words: EncodedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary's n-gram hashes, the word id of each n-gram, and the word id of each letter.

    N-grams are taken from runs of lower-cased letters and marks, and may include the space on either side.
    """
    vocabulary_text = b" ".join([b"", *words.vocabulary, b""]).decode().lower()
    code_points = np.frombuffer(vocabulary_text.encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    word_ids = np.cumsum(code_points == _SPACE) - 1
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    categories = np.zeros(distinct_code_points[-1] + 1, np.uint8)
    categories[distinct_code_points] = [
        ord(unicodedata.category(chr(code))[0]) for code in distinct_code_points
    ]
    is_letter = (categories == ord("L"))[code_points]
    is_letter_or_mark = is_letter | (categories == ord("M"))[code_points]

    char_hashes = splitmix64_mix(np.arange(len(categories)))[
        np.where(is_letter_or_mark, code_points, _SPACE)
    ]
    hashes = char_hashes
    ngrams = [char_hashes[is_letter_or_mark]]
    ngram_word_ids = [word_ids[is_letter_or_mark]]
    is_valid = is_letter_or_mark[:-1] | is_letter_or_mark[1:]
    for length in range(2, LONGEST_NGRAM + 1):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C13) + char_hashes[length - 1 :]
        ngrams.append(hashes[is_valid])
        ngram_word_ids.append(word_ids[: len(is_valid)][is_valid])
        is_valid = is_valid[:-1] & is_letter_or_mark[length - 1 : -1]
    return (
        np.concatenate(ngrams).view(np.int64),
        np.concatenate(ngram_word_ids),
        word_ids[is_letter],
    )
