"""Quality by weak supervision: rules vote or abstain, and a model weighs them.

Each rule looks at one kind of evidence and votes that a text is good (1), bad
(-1) or abstains (0).  How far a vote can be trusted isn't set by hand: expectation
maximisation estimates, for good and for bad texts, how often each rule gives each
vote, and the posterior probability of "good" replaces an all-rules-must-pass filter.

Everything is built from Spark's own column functions.  Texts are read once, their
counts are stored, and the estimation works on the distinct combinations of votes,
of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.storage import checkpointed, stored

VOTES = (-1, 0, 1)
BLANKS = " \t\n\x0b\x0c\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def repeated_words(words_: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the text.

    Windows are sorted by hash, so equal ones are neighbours; the starts of the
    repeated ones are then walked in order, and overlapping windows count each word once.
    """
    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"]))

    def covered(p: Column) -> Column:
        return F.aggregate(p, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
                           lambda a: a["n"])

    return F.when(F.size(words_) < 4, F.lit(0)).otherwise(
        _let(words_, lambda w: _let(windows(w), lambda s: _let(repeated(s), covered)))).cast("long")


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts per document; a null text has no words."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    split = docs.select(F.col(id_col).alias("id"), text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    return split.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[#*$%&|<>]+")).alias("n_symbol_runs"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        F.regexp_count("text", F.lit("[.?]")).alias("n_stops"),
        F.regexp_count("text", F.lit("!")).alias("n_exclaims"),
    )


def default_rules() -> dict[str, Column]:
    """Votes over the columns of :func:`text_measures`.

    Most rules know one fault: they object to it and otherwise have no opinion.  Each
    fault is looked at in two ways, so that a true objection finds support in another.
    """
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    objects = lambda fault: F.when(fault, -1).otherwise(0)
    letters, stops = share("word_chars", "n_words"), share("n_stops", "n_words")
    return {
        "symbols": objects(share("n_symbols", "word_chars") >= 0.03),
        "marked_words": objects(share("n_symbol_runs", "n_words") >= 0.2),
        "capitals": objects(share("n_capitals", "word_chars") >= 0.3),
        "exclaims": objects(share("n_exclaims", "n_words") >= 0.3),
        "repeated_words": objects(share("n_repeat_words", "n_words") >= 0.3),
        "repeated_lines": objects(share("n_dup_lines", "n_lines") >= 0.3),
        "word_length": objects((letters < 3) | (letters > 10)),
        "sentences": F.when(stops.between(0.02, 0.3), 1).when(F.col("n_words") >= 50, -1).otherwise(0),
    }


def _probability(names: list[str], prior: float, rates: Mapping[tuple[str, int], tuple[float, float]]) -> Column:
    """Probability of "good" given the votes; ``rates``: how often good and bad texts get each vote."""
    log_odds = F.lit(math.log(prior / (1 - prior)))
    for name in names:
        weight = F.lit(0.0)
        for vote in VOTES:
            good, bad = rates[name, vote]
            weight = F.when(F.col(name) == vote, math.log(good / bad)).otherwise(weight)
        log_odds = log_odds + weight
    return 1 / (1 + F.exp(-log_odds))


def estimate_votes(votes: DataFrame, names: list[str], rounds: int = 30, tolerance: float = 1e-4) -> Column:
    """Learn from the votes alone how to weigh them; returns the probability of "good".

    Starts from the all-must-pass verdict: good where no rule objects.  Each round
    estimates every rule's vote rates among good and bad texts from the current
    probabilities, then the probabilities from the rates, until the share of good
    texts settles.  A rule whose objections other rules don't bear out loses weight.
    """
    combinations = checkpointed(votes.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1))
    good = F.when(F.least(*names) < 0, 0.05).otherwise(0.95)
    prior = None
    for _ in range(rounds):
        sums = combinations.select("*", (good * F.col("n")).alias("good")).agg(
            F.sum("n").alias("n"), F.sum("good").alias("good"),
            *[F.sum(F.when(F.col(name) == vote, F.col(of))).alias(f"{name} {vote} {of}")
              for name in names for vote in VOTES for of in ("n", "good")]).first()
        n_all, n_good = sums["n"] or 0, sums["good"] or 0.0
        rates = {}
        for name in names:
            for vote in VOTES:
                n, of_good = sums[f"{name} {vote} n"] or 0, sums[f"{name} {vote} good"] or 0.0
                rates[name, vote] = ((of_good + 1) / (n_good + 3), (n - of_good + 1) / (n_all - n_good + 3))
        before, prior = prior, (n_good + 1) / (n_all + 2)
        good = _probability(names, prior, rates)
        if before is not None and abs(prior - before) < tolerance:
            break
    return good


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: Mapping[str, Column] | None = None) -> DataFrame:
    """``id_col``, the text's counts, each rule's vote and ``quality``, the probability that it is good.

    One row per input row: null ids and repeated rows are kept, null and empty texts
    have no words, and an empty table gives an empty result.  Other columns of
    ``docs`` are left out, so their names can't clash.  ``rules`` maps names to votes
    (-1, 0 or 1) over the columns of :func:`text_measures`.
    """
    rules = dict(rules or default_rules())
    names = [f"votes_{name}" for name in rules]
    measures = stored(text_measures(docs, id_col, text_col), "text-measures")
    voted = measures.withColumns(dict(zip(names, rules.values())))
    good = estimate_votes(voted, names)
    return voted.withColumn("quality", good).withColumnRenamed("id", id_col)
