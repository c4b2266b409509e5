"""Quality filtering by weak supervision, using only DataFrame functions.

Each rule votes a document good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy
on good and on bad documents solely from the agreement between rules (Dawid and Skene, 1979). Documents are
then filtered on their posterior probability of being good, so a single unreliable rule cannot drop one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.llm.columns import WHITESPACE, has_word, let, text_or_empty, split_words
from lakemover.operators.frames import stage

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)
MIN_WORDS = 50

# The model is fitted on the count of each vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 11


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates on the columns of `measure_texts`. Abstains if neither is true."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    Rule("length", bad=f"n_words < {MIN_WORDS}", good="n_words >= 100"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        bad="n_non_letters > 0.2 * word_chars",
        good="n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.3 * word_chars",
        good="n_capitals < 0.1 * word_chars",
    ),
    Rule(
        "repeated_phrases",
        bad="n_repeat_words > 0.4 * n_words",
        good="n_repeat_words < 0.25 * n_words",
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "vocabulary",
        bad="n_distinct_words < 3 * sqrt(n_words)",
        good="n_distinct_words > 4 * sqrt(n_words)",
    ),
    Rule(
        "function_words",
        bad="n_short_words < 0.1 * n_words",
        good="n_short_words > 0.2 * n_words",
    ),
    Rule(
        "word_length",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
        good="word_chars > 3.5 * n_words AND word_chars < 7.5 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's vote probabilities given a good or bad one."""

    good_share: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def weights(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log odds of a document being good."""
        return [
            {vote: math.log(good[vote] / bad[vote]) for vote in VOTES}
            for good, bad in self._rules()
        ]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        prior = self.good_share
        return [
            (prior * good[GOOD] + (1 - prior) * bad[BAD])
            / (1 - prior * good[ABSTAIN] - (1 - prior) * bad[ABSTAIN])
            for good, bad in self._rules()
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_likelihood_ratios = [
            F.array(*[F.lit(weight[vote]) for vote in VOTES])[votes[rule_index] - BAD]
            for rule_index, weight in enumerate(self.weights())
        ]
        return 1 / (
            1 + F.exp(-sum(log_likelihood_ratios, F.lit(self.prior_log_odds())))
        )

    def _rules(self):
        return zip(self.on_good, self.on_bad)


# Priors shared by all rules, and their strength as a pseudo-count of documents.
_PRIOR_VOTES_GIVEN_GOOD = {GOOD: 0.8, ABSTAIN: 0.17, BAD: 0.03}
_PRIOR_VOTES_GIVEN_BAD = {GOOD: 0.4, ABSTAIN: 0.2, BAD: 0.4}
_PRIOR_GOOD_PROBABILITY = 0.7
_PRIOR_PSEUDO_COUNT = 10


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the columns of `measure_texts`, followed by `base_failed`, `kept`, `quality` and the rules' `votes`.

    `quality` is the posterior probability under a model fitted on all rows. A document is kept if its quality
    is at least `min_probability`, unless it fails the base check: fewer than 50 words, or more than half of
    them in repeated phrases. Null and empty texts fail this check. Every input row produces an output row,
    including duplicates and rows with a null `doc_id`. No other column is read.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be from 1 to {MAX_RULES} rules")
    doc_votes = stage(
        measure_texts(docs).withColumn(
            "votes", F.array(*[rule.vote() for rule in rules])
        )
    ).rows
    pattern_counts = {
        tuple(votes): count
        for votes, count in doc_votes.groupBy("votes").count().collect()
    }
    quality = fit_label_model(pattern_counts, len(rules)).posterior(F.col("votes"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return doc_votes.select(
        *doc_votes.columns[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        "votes",
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts used by the rules, computed on the full text. All are 0 for a null text.

    `n_repeat_words` counts the words in three-word phrases that occur more than once in the text, `n_dup_lines`
    the non-blank lines that duplicate an earlier line, and `n_short_words` the words of two or three characters.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_chars(char_class: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"[{char_class}]+"), 0), "")
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars(r"#*$%\&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_phrases(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_short_words": F.size(
            F.filter(words, lambda word: F.length(word).isin(2, 3))
        ),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(rf"^\p{{L}}{WHITESPACE}\p{{M}}"),
    }
    tokenized = texts.withColumns(
        {"words": split_words(text), "lines": F.filter(F.split(text, "\n"), has_word)}
    )
    return tokenized.select(
        "doc_id", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    tolerance: float = 1e-6,
    max_steps: int = 200,
) -> LabelModel:
    """Fit the label model by EM on the document count per vote pattern, which is a sufficient statistic."""
    model = LabelModel(
        _PRIOR_GOOD_PROBABILITY,
        [_PRIOR_VOTES_GIVEN_GOOD] * n_rules,
        [_PRIOR_VOTES_GIVEN_BAD] * n_rules,
    )
    sorted_patterns = sorted(pattern_counts.items())
    for _ in range(max_steps):
        previous, model = model, _run_em_step(model, sorted_patterns)
        deltas = [
            old[vote] - new[vote]
            for old, new in zip(previous.weights(), model.weights())
            for vote in VOTES
        ]
        if max(map(abs, deltas)) < tolerance:
            break
    return model


def _run_em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
) -> LabelModel:
    """Compute expected vote counts per class from each pattern's posterior, then re-estimate the model."""
    weights = model.weights()
    prior = model.prior_log_odds()
    good_counts, bad_counts = (
        [
            {vote: vote_prior[vote] * _PRIOR_PSEUDO_COUNT for vote in VOTES}
            for _ in weights
        ]
        for vote_prior in (_PRIOR_VOTES_GIVEN_GOOD, _PRIOR_VOTES_GIVEN_BAD)
    )
    for votes, count in pattern_counts:
        # Treat documents with no BAD vote as good. Otherwise a clean corpus would be split on a harmless feature.
        odds_against = math.exp(
            -prior - sum(weight[vote] for weight, vote in zip(weights, votes))
        ) * (BAD in votes)
        for rule_index, vote in enumerate(votes):
            good_counts[rule_index][vote] += count / (1 + odds_against)
            bad_counts[rule_index][vote] += count * odds_against / (1 + odds_against)
    n_good = sum(good_counts[0].values())
    n_bad = sum(bad_counts[0].values())
    return LabelModel(
        n_good / (n_good + n_bad),
        [{vote: counts[vote] / n_good for vote in VOTES} for counts in good_counts],
        [{vote: counts[vote] / n_bad for vote in VOTES} for counts in bad_counts],
    )


def _words_in_repeated_phrases(words: Column, width: int = 3) -> Column:
    """Count the words covered by repeated `width`-word phrases.

    All phrases are sorted as integers that pack a hash and a position. Only those with matching hashes
    are then sorted and compared as strings.
    """

    def get_phrase(start: Column) -> list[Column]:
        return [
            F.get(words, start + offset if offset else start) for offset in range(width)
        ]

    def find_duplicates(items: Column, is_match) -> Column:
        def get_adjacent_matches(sorted_items: Column) -> Column:
            match_indices = F.filter(
                F.sequence(F.lit(0), F.size(sorted_items)),
                lambda i: is_match(F.get(sorted_items, i - 1), F.get(sorted_items, i)),
            )
            pair_indices = let(
                match_indices,
                lambda indices: F.array_union(
                    indices, F.transform(indices, lambda i: i - 1)
                ),
            )
            return F.transform(pair_indices, lambda i: sorted_items[i])

        return let(F.sort_array(items), get_adjacent_matches)

    starts = F.sequence(F.lit(0), F.size(words) - width)
    sort_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_phrase(start)), 31).bitwiseOR(start),
    )
    candidates = find_duplicates(
        sort_keys, lambda left, right: F.shiftright(left.bitwiseXOR(right), 31) == 0
    )
    candidate_starts = F.transform(
        candidates, lambda key: key.bitwiseAND((1 << 31) - 1).cast("int")
    )
    phrases = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_phrase(start)).alias("text"), start.alias("start")
        ),
    )
    duplicates = find_duplicates(
        phrases, lambda left, right: left["text"] == right["text"]
    )
    positions = F.flatten(
        F.transform(
            duplicates,
            lambda phrase: F.array(*[phrase["start"] + i for i in range(width)]),
        )
    )
    return F.when(F.size(words) > width, F.size(F.array_distinct(positions))).otherwise(
        0
    )
