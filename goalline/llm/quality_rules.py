"""Quality filter by a learned decision list.

Sequential covering learns an ordered list of rules from labelled documents:
each rule is a conjunction of thresholds on text statistics, grown on one part
of the labelled rows and pruned on the other. The list becomes one Spark
conditional expression, so that applying it needs no shuffle and no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Ratios a rule may test, each from 0 to about 1 except the mean word length.
FEATURES = ("symbol_ratio", "upper_ratio", "mark_ratio", "digit_ratio", "repeat_ratio",
            "dup_line_ratio", "short_line_ratio", "mean_word_chars")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in an 8-word window found twice or more."""
    def covered(starts: Column) -> Column:
        following = F.slice(starts, F.lit(2), F.greatest(F.size(starts) - 1, F.lit(0)))
        steps = F.zip_with(starts, following, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def starts_of_repeats(keyed: Column) -> Column:
        following = F.slice(keyed, F.lit(2), F.greatest(F.size(keyed) - 1, F.lit(0)))
        pairs = F.zip_with(keyed, following, lambda a, b: F.when(a["key"] == b["key"], F.array(a["at"], b["at"])))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def count(keys: Column) -> Column:
        keyed = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            _let(_let(keyed, starts_of_repeats), covered))

    def joined(reach: int):
        """Keys of spans twice as long, from those that start ``reach`` words apart."""
        def spans(keys: Column) -> Column:
            n = F.size(keys) - reach
            return F.zip_with(F.slice(keys, F.lit(1), n), F.slice(keys, F.lit(reach + 1), n),
                              lambda a, b: F.xxhash64(a, b))
        return spans

    keys = F.transform(words, lambda w: F.xxhash64(w))
    for reach in (1, 2, 4):  # spans of 2, 4 and then 8 words
        keys = _let(keys, joined(reach))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(keys, count))


def text_statistics(docs: DataFrame, text_col: str = "text", keep: str = "row") -> DataFrame:
    """Statistics of each whole text beside the input row, which is nested in ``keep``.

    A null text has no words. Words are runs of anything but ASCII white space.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(keep), text.alias("text"))

    def length_without(column: str, characters: str) -> Column:
        return F.length(F.translate(column, characters, ""))

    packed = _let(F.filter(F.split("text", WHITE_SPACE), lambda w: w != ""), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    lines = _let(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                 lambda ls: F.struct(F.size(ls).alias("n_lines"),
                                     (F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines")))
    # The few characters that matter, taken out once; counting them in the whole text is slow.
    telling = F.regexp_replace("text", r"[^#*$%&|<>!?0-9\p{Lu}]+", "")
    counted = base.select(keep, packed.alias("w"), lines.alias("l"), telling.alias("telling")).select(
        keep, "w", "l", *[(F.length("telling") - length_without("telling", chars)).alias(name)
                          for name, chars in (("n_symbols", SYMBOLS), ("n_marks", "!?"), ("n_digits", "0123456789"))],
        length_without("telling", SYMBOLS + "!?0123456789").alias("n_upper"))
    longs = {"n_words": "w.n_words", "word_chars": "w.word_chars", "n_symbols": "n_symbols",
             "n_dup_lines": "l.n_dup_lines", "n_repeat_words": "w.n_repeat_words", "n_lines": "l.n_lines",
             "n_upper": "n_upper", "n_marks": "n_marks", "n_digits": "n_digits"}
    return counted.select(keep, *[F.col(source).cast("long").alias(name) for name, source in longs.items()])


def with_ratios(statistics: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES``, zero where a text has no words."""
    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return statistics.withColumns({
        "symbol_ratio": ratio("n_symbols", "word_chars"), "upper_ratio": ratio("n_upper", "word_chars"),
        "mark_ratio": ratio("n_marks", "word_chars"), "digit_ratio": ratio("n_digits", "word_chars"),
        "repeat_ratio": ratio("n_repeat_words", "n_words"), "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "short_line_ratio": ratio("n_lines", "n_words"), "mean_word_chars": ratio("word_chars", "n_words")})


def base_failed() -> Column:
    """The fixed rules: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; the first that fits rejects a document, none keeps it."""

    rules: tuple[tuple[Condition, ...], ...] = field(default=())

    def reason(self) -> Column:
        """The text of the first rule that fits, null where none does."""
        chain = None
        for rule in self.rules:
            fits = _all(rule)
            text = F.lit(" and ".join(map(str, rule)))
            chain = F.when(fits, text) if chain is None else chain.when(fits, text)
        return F.lit(None).cast("string") if chain is None else chain


def _all(conditions) -> Column:
    fits = F.lit(True)
    for c in conditions:
        fits = fits & c.column()
    return fits


def _bucket(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts the value reaches."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut <= value))


def _counts(rows: DataFrame, features: tuple[str, ...]) -> list:
    """Good and bad rows for each feature value bucket: one small aggregate."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}_bin").alias("bin")) for f in features]))
    return (rows.select("bad", pairs.alias("p")).groupBy("p.feature", "p.bin")
            .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())


def _best_condition(counts: list, cuts: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The threshold with the highest gain over the rows now covered."""
    by: dict[str, dict[int, tuple[int, int]]] = {}
    for r in counts:
        by.setdefault(r["feature"], {})[r["bin"]] = (r["bad"], r["good"])
    best: tuple[float, Condition | None] = (0.0, None)
    for feature in sorted(by):
        bins = by[feature]
        all_bad, all_good = (sum(x[i] for x in bins.values()) for i in (0, 1))
        if not all_bad:
            return best
        before = math.log2(all_bad / (all_bad + all_good))
        low_bad = low_good = 0
        for k, cut in enumerate(cuts[feature]):
            bad, good = bins.get(k, (0, 0))
            low_bad, low_good = low_bad + bad, low_good + good
            for above, p, n in ((False, low_bad, low_good), (True, all_bad - low_bad, all_good - low_good)):
                gain = p * (math.log2((p + 0.5) / (p + n + 1)) - before) if p else 0.0
                if gain > best[0] + 1e-9:
                    best = gain, Condition(feature, above, cut)
    return best


def learn_decision_list(labelled: DataFrame, bad_col: str = "bad", max_rules: int = 8, max_conditions: int = 3,
                        bins: int = 64, min_precision: float = 0.95, min_support: int = 5) -> DecisionList:
    """Learn rules that reject documents labelled bad (1) and spare the others (0).

    ``labelled`` has the columns of ``FEATURES`` and the label; rows with a null
    label are ignored. Each rule must reach ``min_precision`` on the rows that
    were not used to grow it. Without rows of both labels the list is empty.
    """
    rows = stored(labelled.where(F.col(bad_col).isNotNull()).select(
        F.col(bad_col).cast("int").alias("bad"), *FEATURES,
        (F.pmod(F.xxhash64(*FEATURES), F.lit(3)) == 0).alias("held")), "labelled-statistics")
    quantiles = rows.stat.approxQuantile(list(FEATURES), [k / bins for k in range(1, bins)], 0.002)
    # Values are rarely above zero for most ratios: the bad rows' own quantiles give finer cuts there.
    of_bad = rows.where("bad = 1").stat.approxQuantile(list(FEATURES), [k / bins for k in range(bins)], 0.002)
    cuts = {f: sorted({*q, *b}) for f, q, b in zip(FEATURES, quantiles, of_bad, strict=True)}
    features = tuple(f for f in FEATURES if cuts[f])
    if not features:
        return DecisionList()
    # Bucket k holds the values below cuts[k] and not below cuts[k - 1].
    binned = stored(rows.withColumns({f"{f}_bin": _bucket(F.col(f), cuts[f]) for f in features}),
                    "binned-statistics")
    rules: list[tuple[Condition, ...]] = []
    open_rows = F.lit(True)
    failed: set[str] = set()  # features whose best rule did not hold on the other rows
    while len(rules) < max_rules and (left := tuple(f for f in features if f not in failed)):
        grown: list[Condition] = []
        while len(grown) < max_conditions:
            _, condition = _best_condition(_counts(
                binned.where(~F.col("held") & open_rows & _all(grown)), left if not grown else features), cuts)
            if condition is None:
                break
            grown.append(condition)
        if not grown:
            break
        rule = _pruned(binned.where(F.col("held") & open_rows), grown, min_precision, min_support)
        if rule is None:
            failed.add(grown[0].feature)
            continue
        failed.clear()
        rules.append(rule)
        open_rows = open_rows & ~_all(rule)
    return DecisionList(tuple(rules))


def _pruned(held: DataFrame, grown: list[Condition], min_precision: float, min_support: int):
    """The prefix of a grown rule that does best on held-back rows, if it is good enough."""
    sums = []
    for k in range(1, len(grown) + 1):
        fits = _all(grown[:k])
        sums += [F.sum(F.when(fits, F.col("bad"))).alias(f"p{k}"), F.sum(F.when(fits, 1 - F.col("bad"))).alias(f"n{k}")]
    got = held.agg(*sums).first()
    best, rule = 0.0, None
    for k in range(1, len(grown) + 1):
        p, n = got[f"p{k}"] or 0, got[f"n{k}"] or 0
        if p >= min_support and p / (p + n) >= min_precision and (p - n) > best:
            best, rule = p - n, tuple(grown[:k])
    return rule


def learn_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      quality_col: str = "quality", max_labelled: int = 20_000) -> DecisionList:
    """Fit the list on at most ``max_labelled`` labelled documents, chosen by a hash of the id."""
    chosen = (labels.where(F.col(quality_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("label_id")).agg((1 - F.min(quality_col)).alias("bad"))
              .orderBy(F.xxhash64("label_id"), "label_id").limit(max_labelled))
    # Two numbers for each of at most max_labelled rows.
    texts = stored(docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(chosen), "label_id"), "labelled-texts")
    return learn_decision_list(with_ratios(text_statistics(texts)).where(~base_failed())
                               .withColumn("bad", F.col("row.bad")))


def judge(docs: DataFrame, rules: DecisionList, text_col: str = "text") -> DataFrame:
    """Statistics, ``base_failed``, ``reason`` and ``kept`` for every document, its row in ``row``."""
    return (with_ratios(text_statistics(docs, text_col)).withColumn("base_failed", base_failed())
            .withColumn("reason", rules.reason())
            .withColumn("kept", ~F.col("base_failed") & F.col("reason").isNull()))


def keep_good(docs: DataFrame, rules: DecisionList, text_col: str = "text") -> DataFrame:
    """The documents that neither the fixed rules nor the learned list reject, columns unchanged."""
    return judge(docs, rules, text_col).where("kept").select("row.*")
