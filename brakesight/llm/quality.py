"""Document quality filtering with weak supervision, using only native Spark expressions.

Each rule is a labelling function that votes good or bad, or abstains. Rule accuracies are not configured: they are
estimated from rule agreement across the corpus by expectation-maximisation (Dawid and Skene, 1979). Documents are
filtered on their posterior probability of being good, so a single negative vote rejects a document only if it comes
from an accurate rule. Spark counts the documents per vote pattern, and fitting needs only those counts.

Quality problems are independent: a page of markup is still bad even if it has no repetition. Each rule therefore
covers one aspect, each aspect has its own latent label, and a document is good if it is good in every aspect.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from brakesight.llm.documents import WORD, let, text_or_empty
from brakesight.sources.workspace import materialise

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard filter applied regardless of votes: a document needs at least 50 words, at most half of them repeated.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class Rule(NamedTuple):
    """A labelling rule: a SQL ``measure`` over the :func:`measure_texts` columns and the conditions for each vote."""

    aspect: str
    name: str
    measure: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote, abstaining if neither condition holds or the measure is null."""
        is_bad = expr(f"({self.measure}) {self.bad}")
        is_good = expr(f"({self.measure}) {self.good}")
        return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("prose", "symbols", "try_divide(n_symbols, n_words)", "< 0.05", "> 0.1"),
    Rule(
        "prose",
        "non_letters",
        "try_divide(n_non_letters, word_chars)",
        "< 0.1",
        "> 0.2",
    ),
    Rule("prose", "capitals", "try_divide(n_capitals, word_chars)", "< 0.15", "> 0.4"),
    Rule(
        "prose",
        "word_length",
        "try_divide(word_chars, n_words)",
        "BETWEEN 4 AND 8",
        "NOT BETWEEN 3 AND 12",
    ),
    Rule("prose", "bare_words", "try_divide(n_bare_words, n_words)", "> 0.7", "< 0.55"),
    Rule(
        "variety",
        "duplicate_lines",
        "if(n_lines > 1, n_dup_lines / n_lines, NULL)",
        "< 0.1",
        "> 0.3",
    ),
    Rule(
        "variety",
        "repeated_phrases",
        "try_divide(n_repeat_words, n_words)",
        "< 0.25",
        "> 0.5",
    ),
    Rule(
        "variety",
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        "> 0.85",
        "< 0.75",
    ),
)

# Initial accuracy and its weight as a pseudo-count of votes, which stabilises the estimate on small corpora.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 5


@dataclass(frozen=True)
class VoteModel:
    """Label model holding the fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracies: tuple[tuple[float, float], ...]

    @classmethod
    def fit(
        cls, counts: Mapping[tuple[int, ...], int], n_rules: int, max_iter: int = 200
    ) -> Self:
        """Fit the model by expectation-maximisation from the document count of each vote pattern."""
        model = cls(0.5, ((_PRIOR_ACCURACY, _PRIOR_ACCURACY),) * n_rules)
        for _ in range(max_iter):
            good_counts = {
                votes: count * model.posterior(votes) for votes, count in counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes] for votes, count in counts.items()
            }
            accuracies = tuple(
                (
                    _smoothed_accuracy(good_counts, rule_idx, GOOD),
                    _smoothed_accuracy(bad_counts, rule_idx, BAD),
                )
                for rule_idx in range(n_rules)
            )
            model = cls(
                (sum(good_counts.values()) + 1) / (sum(counts.values()) + 2), accuracies
            )
            if all(
                abs(model.posterior(votes) - good_counts[votes] / count) < 1e-7
                for votes, count in counts.items()
            ):
                break
        return model

    def evidence(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log odds that a document is good."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in self.accuracies
        ]

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_likelihood_ratio = sum(
            weights[vote] for weights, vote in zip(self.evidence(), votes, strict=True)
        )
        return self.good_share / (
            self.good_share + (1 - self.good_share) * math.exp(-log_likelihood_ratio)
        )

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        """Return :meth:`posterior` as a Spark column expression."""
        log_likelihood_ratio = sum(
            when(vote == GOOD, weights[GOOD])
            .when(vote == BAD, weights[BAD])
            .otherwise(0.0)
            for weights, vote in zip(self.evidence(), votes, strict=True)
        )
        return self.good_share / (
            self.good_share + (1 - self.good_share) * exp(-log_likelihood_ratio)
        )


def _smoothed_accuracy(
    pattern_counts: Mapping[tuple[int, ...], float], rule_idx: int, label: int
) -> float:
    n_correct = sum(
        count for votes, count in pattern_counts.items() if votes[rule_idx] == label
    )
    n_incorrect = sum(
        count for votes, count in pattern_counts.items() if votes[rule_idx] == -label
    )
    return (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
        n_correct + n_incorrect + _PRIOR_VOTES
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def find_adjacent_duplicates(sorted_entries: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
                | (key(entry) == key(get(sorted_entries, i + 1))),
            )

        return let(sort_array(entries), find_adjacent_duplicates)

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    # Sorting integers is much cheaper than sorting strings, so only trigrams with equal hashes are compared as strings.
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    hashed = transform(
        first_words,
        lambda _, pos: shiftleft(F.hash(*get_trigram(pos)).cast("bigint"), 32) + pos,
    )
    candidates = find_duplicates(hashed, lambda entry: shiftright(entry, 32))
    positions = transform(
        candidates, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int")
    )
    trigrams = transform(
        positions,
        lambda pos: struct(
            concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("at")
        ),
    )
    repeated = find_duplicates(trigrams, lambda entry: entry["text"])
    covered_positions = flatten(
        transform(repeated, lambda entry: sequence(entry["at"], entry["at"] + 2))
    )
    return size(array_distinct(covered_positions))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the text metrics used by the rules. Null text is treated as empty."""
    text = text_or_empty()

    def count_chars_excluding(char_class: str) -> Column:
        return length(regexp_replace(text, f"{char_class}+", ""))

    def compute_word_metrics(words: Column) -> Column:
        return struct(
            size(words).alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
            size(array_distinct(words)).alias("n_distinct_words"),
        )

    parsed_df = docs.select(
        "doc_id",
        "text",
        let(regexp_extract_all(text, lit(WORD), 0), compute_word_metrics).alias(
            "words"
        ),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    n_non_alpha_words = regexp_count(
        text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D][^\x20\x09-\x0D]*")
    )
    counts = {
        "n_words": col("words.n_words"),
        "word_chars": col("words.word_chars"),
        "n_symbols": count_chars_excluding("[^#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("words.n_repeat_words"),
        "n_lines": size("lines"),
        "n_distinct_words": col("words.n_distinct_words"),
        "n_bare_words": col("words.n_words") - n_non_alpha_words,
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}\x20\x09-\x0D]"),
    }
    return parsed_df.select(
        "doc_id", *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def fit_vote_model(metrics_df: DataFrame, rules: Sequence[Rule]) -> VoteModel:
    """Fit a model for one aspect's rules from their votes on all documents in ``metrics_df``."""
    # Safe to collect: there are at most 3 ** len(rules) vote patterns.
    patterns = (
        metrics_df.groupBy(*[rule.vote().alias(rule.name) for rule in rules])
        .count()
        .collect()
    )
    return VoteModel.fit(
        {tuple(votes): count for *votes, count in sorted(patterns)}, len(rules)
    )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the :func:`measure_texts` metrics for each row, plus ``base_failed``, ``p_quality`` and ``kept``.

    A document is kept if it passes the base filter and its ``p_quality`` is at least ``min_quality``. Null and empty
    texts fail the base filter, and every rule abstains on them. Every row is scored and counted regardless of its id;
    identical texts get identical results. Empty input returns no rows, and other columns are ignored.
    """
    metrics_df = materialise(measure_texts(docs))
    p_quality = lit(1.0)
    for aspect in dict.fromkeys(rule.aspect for rule in rules):
        aspect_rules = [rule for rule in rules if rule.aspect == aspect]
        p_quality *= fit_vote_model(metrics_df, aspect_rules).posterior_column(
            [rule.vote() for rule in aspect_rules]
        )
    scored_df = metrics_df.withColumns(
        {"base_failed": expr(BASE_FAILURE), "p_quality": p_quality}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("p_quality") >= min_quality)
    )
