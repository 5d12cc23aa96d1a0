"""Rule-based quality filter: surface rules plus a log-likelihood ratio between
trusted text and the whole corpus.

Word n-grams are counted by their full 64-bit hash, once over all documents and once over
the trusted ones: two multinomials, as large as the vocabulary.  A document's score is the
mean over its n-grams of log(p_trusted / p_corpus), so length does not matter.

Trusted text sets aside a share of its probability for n-grams it has not shown yet: the share
of its own n-grams that it shows only once.  That share is dealt out as the corpus has them, so
any n-gram new to trusted text scores the logarithm of the share, be it rare or common.  A text
of nothing else scores just that.  Every trusted text, judged by the counts of all the others, shows
what good text scores, in small languages too: the threshold lies a fixed part of the way from
the lowest of them (but for a few) to text of new n-grams only, whatever the size of the corpus.

The most frequent n-grams are looked up in a broadcast table.  If that cannot hold all, the others are
looked up in a shuffled join, so no two n-grams ever share a counter.  A broadcast bitmap of those others
keeps most n-grams that trusted text never shows, which have nothing to look up, out of that shuffle.

All of it is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import blank_split, written

SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """``min_words``: fewer words fail.  ``max_repeat_percent``: more words in repeated
    ``window``-word runs fail.  ``strangeness``: how far below ``lowest`` (a share) of the
    trusted texts a score may lie, on the way to that of text with new n-grams only (1).  ``frequent``: at most so many n-grams are broadcast."""
    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    strangeness: float = 0.1
    lowest: float = 0.02
    ngram: int = 1
    frequent: int = 1 << 20


def _word_hashes(parts: Column) -> Column:
    return F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(w))


def _runs(hashes: Column, n: int) -> Column:
    """One hash for each run of n neighbouring entries; none if there are fewer."""
    if n == 1:
        return hashes
    half = n // 2
    left = _runs(hashes, half)
    # A run of n is two runs of n // 2, plus one entry when n is odd.
    # ``left`` is handed over by transform, because an expression that is used twice is also computed twice.
    pairs = F.get(F.transform(F.array(left), lambda x: F.zip_with(
        x, F.slice(x, half + 1, 1 << 30), lambda a, b: F.xxhash64(a, b))), 0)
    if n % 2:
        pairs = F.zip_with(pairs, F.slice(hashes, n, 1 << 30), lambda a, b: F.xxhash64(a, b))
    # zip_with pads the shorter side, which leaves n - 1 partial runs at the end.
    return F.slice(pairs, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))


def surface_counts(docs: DataFrame, window: int = 5, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the working
    column ``_hashes`` (one per word).

    A null text counts as empty.  ``n_dup_lines`` are lines with a word that equal an
    earlier line; ``n_repeat_words`` are words inside a ``window``-word run that occurs
    at least twice in the text, the first occurrence included."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (docs.withColumn("_parts", blank_split(F.col(text)))
               .withColumn("_hashes", _word_hashes(F.col("_parts")))
               .withColumn("_lines", lines)
               .withColumn("_runs", _runs(F.col("_hashes"), window))
               .withColumn("_again", F.size("_runs") > F.size(F.array_distinct("_runs"))))
    # Only texts with a repeated run need to know where the repeats are.
    by_hash = F.sort_array(F.transform("_runs", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    placed = counted.withColumn("_sorted", F.when(F.col("_again"), by_hash))
    same = lambda x, k: F.coalesce(x["g"] == F.get("_sorted", k)["g"], F.lit(False))
    starts = F.sort_array(F.transform(
        F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    placed = placed.withColumn("_starts", F.when(F.col("_again"), starts))
    # Runs that overlap share words: each start adds the words since the last start.
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(window), at - s["last"])).alias("n"),
                               at.alias("last")),
        lambda s: s["n"])
    return placed.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "word_chars": (F.length(body) - F.size("_parts") + 1).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(F.col("_again"), covered).otherwise(0).cast("long"),
    }).drop("_parts", "_lines", "_runs", "_again", "_sorted", "_starts")


def _grams(rules: QualityRules) -> Column:
    return _runs(_word_hashes(blank_split(F.col("text"))), rules.ngram)


def _gram_rows(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``docs`` with a row for each n-gram (``gram``) in place of the text."""
    kept = [c for c in docs.columns if c != "text"]
    single = rules.ngram == 1
    parts = blank_split(F.col("text")) if single else _grams(rules)
    # explode would put a filter on the array's size first, for which the array is computed once more.
    rows = docs.select(*kept, parts.alias("_parts")).select(*kept, F.explode_outer("_parts").alias("_part"))
    # Single words are hashed as rows, in compiled code.
    return rows.where("_part <> ''" if single else "_part is not null").select(
        *kept, (F.xxhash64("_part") if single else F.col("_part")).alias("gram"))


def gram_counts(docs: DataFrame, trusted: DataFrame, rules: QualityRules) -> tuple[DataFrame, int, int, float]:
    """``gram`` and how often it occurs in the ``corpus`` and in ``trusted`` text, for every n-gram that trusted
    text holds; the number of n-grams in all documents and in all trusted ones; and the share set aside for new ones."""
    marked = docs.join(trusted.withColumn("_trusted", F.lit(1)), "doc_id", "left").select("_trusted", "text")
    counts = written(_gram_rows(marked, rules)
                     .groupBy("gram").agg(F.count(F.lit(1)).alias("corpus"), F.count("_trusted").alias("trusted")),
                     "gram-counts")
    corpus, known, once = counts.agg(F.sum("corpus"), F.sum("trusted"), F.count_if(F.col("trusted") == 1)).first()
    return counts.where("trusted > 0"), corpus or 0, known or 0, (once + 1) / (known + 2) if known else 1.0


def _own_grams(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``hash`` of each text, its ``size`` in n-grams, and each distinct ``gram`` with how often it is the text's ``own``."""
    # Equal n-grams are neighbours once sorted; a group ends where the next one starts.
    first = lambda g, i: F.when(~g.eqNullSafe(F.get("_sorted", i - 1)), i)
    own = lambda at, i: F.struct(F.get("_sorted", at).alias("gram"),
                                 (F.coalesce(F.get("_firsts", i + 1), F.size("_sorted")) - at).alias("own"))
    return (docs.select(F.xxhash64("text").alias("hash"), F.sort_array(_grams(rules)).alias("_sorted"))
            .withColumn("_firsts", F.array_compact(F.transform("_sorted", first)))
            .select("hash", F.size("_sorted").alias("size"), F.inline(F.transform("_firsts", own))))


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` n-grams reach in number."""
    # One row for each power of two.
    digits = {r.digits: r["count"] for r in
              counts.groupBy(F.length(F.bin("corpus")).alias("digits")).count().collect()}
    least = 64
    while least > 1 and digits.get(least - 1, 0) <= most:
        least -= 1
        most -= digits.get(least, 0)
    return 1 << (least - 1)


def split_by_bitmap(found: DataFrame, rare: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``found`` (gram, trusted, ...) in two parts: rows that have their counts or whose n-gram is surely not in
    ``rare``, and rows whose n-gram may be there.

    The bitmap has one bit for each value of 27 bits of an n-gram: 2^17 rows of 16 numbers at most, however many
    n-grams there are.  The more there are, the more rows are looked up in vain."""
    slot, part = F.shiftrightunsigned("gram", 47), F.shiftright("gram", 6).bitwiseAND(15).cast("int")
    bit = F.col("gram").bitwiseAND(63).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    # Single n-grams take less room in a shuffle than half-empty rows of 16 numbers.
    bitmap = rare.select("gram", slot.alias("_slot")).repartition("_slot").groupBy("_slot").agg(F.array(*[F.bit_or(F.when(part == i, one)) for i in range(16)]).alias("_bits"))
    marked = (found.withColumn("_slot", F.when(F.col("trusted").isNull(), slot))
              .join(F.broadcast(bitmap), "_slot", "left"))
    maybe = F.coalesce(F.getbit(F.get("_bits", part), bit) == 1, F.lit(False))
    return marked.where(~maybe).select(*found.columns), marked.where(maybe).select(*found.columns)


def text_scores(docs: DataFrame, trusted: DataFrame, rules: QualityRules) -> tuple[DataFrame, float]:
    """``score`` by ``hash`` of the text, for all texts with an n-gram, and the lowest score that passes."""
    # Written, so that the planner knows their size: few ids are broadcast, many are joined by a shuffle.
    ids = written(trusted.select("doc_id").where("doc_id is not null").distinct(), "trusted-ids")
    counts, corpus, known, share = gram_counts(docs, ids, rules)
    least = _least_frequent(counts, rules.frequent)
    frequent = F.broadcast(counts.where(F.col("corpus") >= least))
    rare = counts.where(F.col("corpus") < least)

    def counted(grams: DataFrame, all_known: bool = False) -> DataFrame:
        found = grams.join(frequent, "gram", "left")
        if least == 1:
            return found
        settled, others = ((found.where("trusted is not null"), found.where("trusted is null")) if all_known
                           else split_by_bitmap(found, rare))
        return settled.union(others.select(*grams.columns).join(rare, "gram", "left").select(*found.columns))

    def ratio(held: Column, of: Column) -> Column:
        relative = (held / of) / (F.col("corpus") / F.lit(float(corpus)))
        return F.log(F.coalesce(relative, F.lit(0.0)) * (1 - share) + share)

    # Texts are hashed before their n-grams become rows, so once each.
    grams = _gram_rows(docs.select(F.xxhash64("text").alias("hash"), "text"), rules)
    # Copies of a text add the same n-grams again, which leaves the mean as it is.  Written, so
    # that a join with many copies of one text can be split over tasks.
    scores = written(counted(grams).groupBy("hash").agg(F.avg(ratio(F.col("trusted"), F.lit(float(known or 1)))).alias("score")),
                     "text-scores")
    # A trusted text would vouch for itself, so its own n-grams are taken out of the counts.
    others = ratio(F.col("trusted") - F.col("own"), F.greatest(F.lit(known) - F.col("size"), F.lit(1)))
    good = counted(_own_grams(docs.join(ids, "doc_id"), rules), all_known=True).groupBy("hash").agg(
        (F.sum(F.col("own") * others) / F.sum("own")).alias("score"))
    low = good.agg(F.percentile_approx("score", rules.lowest)).first()[0] or 0.0
    return scores, low + rules.strangeness * min(math.log(share) - low, 0.0)


def judge(docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The surface counts, ``base_failed``, ``score`` and ``kept`` of every document,
    beside ``row``, a struct of all its columns.

    Null and empty texts have no words: they fail the surface rules and score 0.
    Without trusted documents the surface rules decide alone.  Every row is judged on
    its own, so repeated rows get equal verdicts; an empty table gives an empty result.
    """
    # Numbered, so that no column clashes and those not asked for are left out of the join.
    own = {f"_own{i}": c for i, c in enumerate(docs.columns)}
    counted = surface_counts(docs.select(*[F.col(c).alias(k) for k, c in own.items()], "text"), rules.window)
    failed = ((F.col("n_words") < rules.min_words)
              | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    # Unpacked from one struct, so that a filter on a verdict runs on its value instead of
    # being pushed down as a copy of everything above.
    surface = (counted.withColumn("base_failed", failed)
               .select(*own, F.xxhash64("text").alias("_hash"), F.inline(F.array(F.struct(*counts)))))
    scores, least = text_scores(docs.select("doc_id", "text"), trusted, rules)
    return (surface.join(scores, F.col("_hash") == F.col("hash"), "left")
            .withColumn("score", F.coalesce("score", F.lit(0.0)))
            .select(F.struct(*[F.col(k).alias(c) for k, c in own.items()]).alias("row"), *counts, "score",
                    (~F.col("base_failed") & (F.col("score") >= least)).alias("kept")))
