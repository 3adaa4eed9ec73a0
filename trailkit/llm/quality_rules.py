"""Learn readable quality rules from labelled documents and apply them as Spark conditions.

Sequential covering: a rule is a conjunction of thresholds on document statistics that picks
out bad documents. It grows one condition at a time on two thirds of the labelled rows, loses
the conditions that do not help on the other third, and the documents it covers leave the
table before the next rule is grown. The result is an ordered list, applied as one ``CASE``
expression. All counting happens in Spark aggregations over binned statistics; the driver
sees a table of (statistic, bin) counts, whose size does not depend on the data.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import packed, stored, unpacked, words

#: Thresholds tried for each statistic, most rules in a list, most conditions in a rule.
BINS, MOST_RULES, MOST_CONDITIONS = 32, 8, 4
#: A rule must be right on this share of the documents that it covers and did not learn from.
LEAST_PRECISION = 0.8
REPEATED_WINDOW = 5

Rule = list[tuple[str, str, float]]


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(found: Column, window: int = REPEATED_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text holds more than once.

    Every intermediate array is bound to a name: an expression used inside a lambda would be
    computed again for each element.
    """
    def twice(placed: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        return F.filter(placed, lambda x, k: same(F.get(placed, k - 1), x) | same(F.get(placed, k + 1), x))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - s, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bound(placed, lambda p: F.array_sort(F.transform(twice(p), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bound(starts, covered))

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - window)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window))))

    return F.when(F.size(found) <= window, F.lit(0)).otherwise(bound(found, lambda w: bound(hashes(w), count)))


def statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each row of ``docs``; NULL texts count as empty.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` and drops
    columns of these names that ``docs`` had.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = F.col("words")
    return (docs.withColumn("words", words(F.col("text")))
            .withColumns({
                "n_words": F.size(found).cast("long"),
                "word_chars": F.length(F.array_join(found, "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": repeated_words(found).cast("long"),
                "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
                "n_marks": F.regexp_count(text, F.lit(r"[!?]")).cast("long"),
            }).drop("words"))


def features() -> dict[str, Column]:
    """What rules may ask about a document, from its ``statistics``."""
    size = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_chars": F.col("word_chars") / size,
        "symbols_per_word": F.col("n_symbols") / size,
        "repeated_share": F.col("n_repeat_words") / size,
        "dup_lines_per_word": F.col("n_dup_lines") / size,
        "capitals_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "marks_per_word": F.col("n_marks") / size,
    }


def condition(rule: Rule) -> Column:
    """True where every threshold of ``rule`` holds."""
    have = features()
    tests = [have[name] >= F.lit(cut) if side == ">=" else have[name] < F.lit(cut) for name, side, cut in rule]
    return reduce(lambda a, b: a & b, tests)


def gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """First-order inductive learning: bad documents kept, times the information gained on each."""
    if not bad:
        return -math.inf
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def candidates(rows: DataFrame, cuts: dict[str, list[float]], names: list[str]) -> list[tuple]:
    """Bad and good rows on each side of every threshold, from one pass over ``rows``."""
    have = features()
    place = [F.struct(F.lit(k).alias("name"), sum((have[n] >= F.lit(c)).cast("int") for c in cuts[n]).alias("bin"))
             for k, n in enumerate(names) if cuts[n]]
    if not place:
        return []
    counts = (rows.select("bad", F.explode(F.array(*place)).alias("at")).groupBy("at.name", "at.bin")
              .agg(F.sum(F.col("bad").cast("int")), F.sum((~F.col("bad")).cast("int"))).collect())
    found = []
    for k, name in enumerate(names):
        own = {b: (x, y) for n, b, x, y in counts if n == k}
        for at, cut in enumerate(cuts[name]):
            for side, bins in ((">=", range(at + 1, len(cuts[name]) + 1)), ("<", range(at + 1))):
                found.append(((name, side, cut), *(sum(own.get(b, (0, 0))[j] for b in bins) for j in (0, 1))))
    return found


def learn(labelled: DataFrame) -> list[Rule]:
    """Learn rules for bad documents from ``statistics`` with a boolean column ``bad``.

    Rows with a NULL label are ignored. A rule that fails on the pruning rows is dropped with
    the statistic that led to it. Without any bad row the list is empty and all documents pass.
    """
    names = list(features())
    rows = stored(labelled.where("bad is not null").withColumn("prune", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled-statistics")
    shares = [k / BINS for k in range(1, BINS)]
    spread = rows.select(*(c.alias(n) for n, c in features().items())).agg(
        *(F.percentile_approx(n, shares, 1000).alias(n) for n in names)).first()
    cuts = {n: sorted({x for x in spread[n] or [] if x is not None}) for n in names}
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        left = rows.where(~F.coalesce(reduce(lambda a, b: a | b, map(condition, rules)), F.lit(False))) if rules else rows
        rule: Rule = []
        bad = good = None
        while len(rule) < MOST_CONDITIONS and good != 0:
            grow = left.where(~F.col("prune"))
            sides = candidates(grow.where(condition(rule)) if rule else grow, cuts, names)
            if bad is None:
                first = sides[:2] if sides else [(None, 0, 0)]
                bad, good = (sum(s[j] for s in first) for j in (1, 2))
            if not bad:
                break
            best = max(sides, key=lambda s: gain(s[1], s[2], bad, good))
            if gain(best[1], best[2], bad, good) <= 1e-9:
                break
            rule.append(best[0])
            bad, good = best[1:]
        if not rule:
            break
        held = left.where("prune")
        hits = held.agg(*(F.count(F.when(condition(rule[:k]) & (F.col("bad") == want), 1))
                          for k in range(1, len(rule) + 1) for want in (True, False))).first()
        worth = [(hits[2 * k] - hits[2 * k + 1]) / max(hits[2 * k] + hits[2 * k + 1], 1) for k in range(len(rule))]
        keep = max(range(len(rule)), key=lambda k: (worth[k], -k))
        if hits[2 * keep] < LEAST_PRECISION * max(hits[2 * keep] + hits[2 * keep + 1], 1):
            cuts[rule[0][0]] = []  # misleading here: go on with the other statistics
            continue
        rules.append(rule[: keep + 1])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that a document meets, from 1; NULL if it meets none."""
    if not rules:
        return F.lit(None).cast("int")
    chain = F.when(condition(rules[0]), 1)
    for k, rule in enumerate(rules[1:], 2):
        chain = chain.when(condition(rule), k)
    return chain


def judge(docs: DataFrame, labels: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add statistics, ``base_failed``, ``rule`` and ``kept`` to the rows of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 is bad). Texts of under 10 words, and those with over a
    fifth of their words in repeated runs, fail at once; the learned rules judge the others.
    Without ``keep_text`` the result has no texts, which saves storing them. Columns of ``docs`` with the
    names of added ones are replaced.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = statistics(packed(docs)).withColumn("base_failed", base)
    measured = stored(measured if keep_text else measured.drop("text"), "document-statistics")
    wanted = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    rules = learn(measured.drop("other_columns").where(~F.col("base_failed")).join(wanted, "doc_id"))
    judged = measured.withColumn("rule", verdict(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    return unpacked(judged, docs.columns, tuple(c for c in judged.columns if c not in ("doc_id", "text", "other_columns")))
