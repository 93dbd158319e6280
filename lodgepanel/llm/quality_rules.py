"""Weak supervision of document quality.

Several rules look at counts of a document; each votes good or bad, or abstains. How often
each rule votes which way on good and on bad documents isn't given: expectation maximisation
estimates it from the votes of all documents. The posterior probability of quality then
weighs every vote by what it has turned out to be worth, so that one weak rule doesn't
reject a document and several together do.

Everything that touches documents is built from DataFrame functions. Only the number of
documents per vote pattern, at most three to the power of the number of rules, reaches the
estimation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.llm.tables import let, read_table, words, written

WINDOW = 8  # words in a passage that counts as repeated
GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``measure`` is at least ``bad``, good where it is at most ``good``.

    Most rules know one kind of junk only; that a document isn't of that kind says little, so
    they have no ``good`` and abstain.
    """

    name: str
    measure: Column
    bad: float
    good: float | None = None

    def vote(self) -> Column:
        vote = F.when(self.measure >= self.bad, BAD)
        if self.good is not None:
            vote = vote.when(self.measure <= self.good, GOOD)
        return F.coalesce(vote, F.lit(ABSTAIN))


def default_rules() -> list[Rule]:
    """Rules on the columns of ``text_counts``."""
    share = lambda part, whole="n_words": F.try_divide(F.col(part), F.col(whole))
    variety = F.try_divide(F.col("n_distinct_words"), F.sqrt("n_words"))
    return [
        Rule("symbols", share("n_symbols"), 0.2),
        Rule("repeated_lines", share("n_dup_lines", "n_lines"), 0.5),
        Rule("repeated_passages", share("n_repeat_words"), 0.28),
        Rule("few_distinct_words", -variety, -2.5),
        Rule("capitals", share("n_capitals", "word_chars"), 0.4),
        Rule("exclamations", share("n_exclamations"), 0.3),
        Rule("plain_words", -share("n_plain_words"), -0.4, -0.75),
    ]


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words inside passages of ``window`` words that occur twice or more in a text.

    The first occurrence counts too, and a word in several such passages counts once.
    """

    def covered(hashes: Column) -> Column:
        in_order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(ranked: Column) -> Column:
            same = lambda x, k: (F.get(ranked, k - 1)["h"] == x["h"]) | (F.get(ranked, k + 1)["h"] == x["h"])
            return F.array_sort(F.transform(F.filter(ranked, lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["i"]))

        def total(begins: Column) -> Column:
            reach = F.transform(begins, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(begins, k + 1) - s, F.lit(window))))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        return let(let(in_order, starts), total)

    def windows(word_hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(word_hashes) - window)
        return F.transform(places, lambda i: F.xxhash64(*(F.get(word_hashes, i + k) for k in range(window))))

    def counted(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= window, 0).otherwise(let(let(hashed, windows), counted))


# Letters with their combining marks, which many scripts write vowels with, and the joiners between them.
PLAIN_WORD = "(?<!\\S)[\\p{L}\\p{M}\\x{200C}\\x{200D}]++[.,;:?!\\x{0964}]?(?!\\S)"


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts of every whole text, beside the columns of ``docs`` other than the text.

    A null text has no words, and a column of ``docs`` named like a count gives way to it.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.withColumns({"__body": body, "__words": words(body), "__lines": lines}).drop(text)
    tokens, rows, whole = F.col("__words"), F.col("__lines"), F.col("__body")
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(rows),
        "n_dup_lines": F.size(rows) - F.size(F.array_distinct(rows)),
        "n_repeat_words": repeated_words(tokens),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_capitals": F.regexp_count(whole, F.lit("\\p{Lu}")),
        "n_exclamations": F.regexp_count(whole, F.lit("!")),
        "n_plain_words": F.regexp_count(whole, F.lit(PLAIN_WORD)),
    }
    return split.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("__body", "__words", "__lines")


def log_odds(chance: float) -> float:
    return math.log(chance / (1 - chance))


def fit_accuracies(patterns: dict[tuple[int, ...], int], n_rules: int, balance: float = 0.5, start: float = 0.9, weight: float = 10.0) -> list[float]:
    """How often each rule is right when it votes, by expectation maximisation.

    ``patterns`` counts the documents with each pattern of votes. Whether a rule votes at all
    is taken to tell nothing about quality. ``start`` is the accuracy expected beforehand, and
    counts like ``weight`` votes; it keeps rules that never vote, and empty tables, defined.
    """
    accuracy = [start] * n_rules
    while True:
        right, voted = [start * weight] * n_rules, [weight] * n_rules
        for votes, n in patterns.items():
            good = 1 / (1 + math.exp(-log_odds(balance) - sum(v * log_odds(a) for v, a in zip(votes, accuracy, strict=True))))
            for j, v in enumerate(votes):
                if v != ABSTAIN:
                    right[j] += n * (good if v == GOOD else 1 - good)
                    voted[j] += n
        new = [min(max(r / v, 1e-6), 1 - 1e-6) for r, v in zip(right, voted, strict=True)]
        if max((abs(a - b) for a, b in zip(new, accuracy, strict=True)), default=0.0) < 1e-6:
            return new
        accuracy = new


def quality_posterior(counts: DataFrame, rules: list[Rule] | None = None, balance: float = 0.5) -> DataFrame:
    """``counts`` with ``quality``, the posterior probability that a document is good.

    ``balance`` is the probability without any vote. ``counts`` is read twice, so it should
    be a written table. An empty table stays empty.
    """
    rules = default_rules() if rules is None else rules
    votes = [f"__vote{j}" for j in range(len(rules))]
    voted = counts.withColumns({name: rule.vote() for name, rule in zip(votes, rules, strict=True)})
    patterns = {tuple(row[:-1]): row[-1] for row in voted.groupBy(*votes).count().collect()}
    odds = F.lit(log_odds(balance))
    for vote, accuracy in zip(votes, fit_accuracies(patterns, len(rules), balance), strict=True):
        odds = odds + F.col(vote) * log_odds(accuracy)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).drop(*votes)


def judged(counts: DataFrame, rules: list[Rule] | None = None, threshold: float = 0.3) -> DataFrame:
    """``counts`` with ``quality``, ``base_failed`` and ``kept``.

    Documents of under 20 words, and those with over 30 percent of their words in repeated
    passages, fail outright. The others are kept if their quality is at least ``threshold``:
    by default a single bad vote rejects only if its rule is right more than 70 percent of
    the time, while several weaker ones do so together.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rated = quality_posterior(counts, rules).withColumn("base_failed", failed)
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    counts = written(text_counts(read_table(spark, data_dir, "documents").select("doc_id", "text")), "quality-counts")
    return judged(counts).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
