"""Quality rules for texts, DataFrame functions only: fixed limits, and outliers among texts of the same origin.

What is normal differs between languages and sources, so each such group gets its own
centre and covariance of a few text statistics. Both come from the three quarters of the
group that lie closest together (minimum covariance determinant), which junk can't sway.
A text is dropped if its Mahalanobis distance from the centre is too large. Where a group
is too small for an estimate, that of all texts in its language counts, or of all texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
GROUP = ["lang", "source"]
#: Statistics of a group's vectors: mean word length, shares of symbols, of repeated lines' words and of repeated words.
SIZE = 4
#: Smallest standard deviation that each statistic is taken to have; most texts have no symbol or repetition at all.
FLOORS = (0.06, 0.06, 0.06, 0.1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _repeated(words: Column, size: int) -> Column:
    """How many words lie in a run of ``size`` words that the text has more than once."""
    def covered(hashes: Column) -> Column:
        def places(ordered: Column) -> Column:
            same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
            twice = F.filter(F.transform(ordered, lambda x, i: F.when(
                same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)), x["i"])), lambda i: i.isNotNull())
            return let(F.sort_array(twice), lambda at: _sum(F.transform(
                at, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - p, F.lit(size))))))
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, places))

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, F.lit(size))))
    return F.when(F.size(words) < size + 1, 0).otherwise(let(runs, covered))


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, SPACE), "")
    return let(words, lambda w: F.struct(*[c.cast("long").alias(name) for name, c in {
        "n_words": F.size(w), "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated(w, 8)}.items()]))


def _vector() -> list[Column]:
    """Transformed statistics; a hundred average words are added, so short texts don't stand out by chance."""
    words = F.col("n_words") + 100
    return [F.log((F.col("word_chars") + 600) / words), F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 600)),
            F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky factor l."""
    y: list[Column] = []
    for i in range(SIZE):
        y.append((F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{j}") * y[j] for j in range(i)), F.lit(0.0))) / F.col(f"l{i}{i}"))
    return sum((v * v for v in y), F.lit(0.0))


def _factored(groups: DataFrame) -> DataFrame:
    """Groups with m0.. and the Cholesky factor of their covariance c00.."""
    for i in range(SIZE):
        for j in range(i + 1):
            rest = F.coalesce(F.col(f"c{i}{j}"), F.lit(0.0)) - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOORS[i] ** 2) if i == j else rest / F.col(f"l{j}{j}"))
    return groups.select("home", *[f"m{i}" for i in range(SIZE)], *[f"l{i}{j}" for i in range(SIZE) for j in range(i + 1)])


def _estimate(rows: DataFrame) -> DataFrame:
    return _factored(rows.groupBy("home").agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(SIZE)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(SIZE) for j in range(i + 1)]))


def _homes(stats: DataFrame, enough: float) -> DataFrame:
    """Each group with ``home``, the narrowest of it, its language and all texts that has ``enough`` good texts, and ``wider``, all three."""
    sizes = materialize(stats.groupBy(*GROUP).agg(F.count_if(~F.col("base_failed")).alias("n")))
    languages = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    own, language, every = F.xxhash64(F.lit(2), *GROUP), F.xxhash64(F.lit(1), "lang"), F.xxhash64(F.lit(0))
    return materialize(sizes.join(languages, "lang").select(
        *GROUP, F.when(F.col("n") >= enough, own).when(F.col("n_lang") >= enough, language).otherwise(every).alias("home"),
        F.array(own, language, every).alias("wider")))


def judge_quality(docs: DataFrame, limit: float = 25.0, steps: int = 3, core: float = 0.75, least: int = 50) -> DataFrame:
    """doc_id, the text statistics, base_failed, distance and kept of each row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` marks texts of under 20 words or with over 30 % of their words in
    repeated eight-word runs. ``kept`` is false for these and for texts whose squared
    distance exceeds ``limit``. Each step takes the share ``core`` of a group that is
    closest to the last estimate and estimates anew. Groups of under ``least`` such texts
    are judged by the estimate of their language, or of all texts if that is as small. A NULL text is empty; a NULL lang or source is a group like any other.
    """
    stats = docs.select("doc_id", *[F.coalesce(g, F.lit("")).alias(g) for g in GROUP],
                        text_statistics(F.coalesce("text", F.lit(""))).alias("s")).select("doc_id", *GROUP, "s.*")
    stats = stats.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    stats = materialize(stats.select("*", *[x.alias(f"x{i}") for i, x in enumerate(_vector())]))
    homes = _homes(stats, least / core)
    # A text counts for every estimate in use that covers it: its group's, its language's and that of all.
    members = materialize(homes.select(*GROUP, F.explode("wider").alias("home")).join(homes.select("home").distinct(), "home"))
    good = stats.where("NOT base_failed").join(members, GROUP).select("home", *[f"x{i}" for i in range(SIZE)])
    middle = good.groupBy("home").agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(SIZE)])
    groups = materialize(_factored(middle.select("*", *[F.lit(0.01 if i == j else 0.0).alias(f"c{i}{j}") for i in range(SIZE) for j in range(i + 1)])))
    for _ in range(steps):
        placed = good.join(groups, "home").select("home", _distance().alias("d"), *[f"x{i}" for i in range(SIZE)])
        near = materialize(placed.groupBy("home").agg(F.percentile_approx("d", core).alias("most")))
        groups = materialize(_estimate(placed.join(near, "home").where("d <= most")))
    distance = _distance()
    groups = materialize(homes.drop("wider").join(groups, "home"))
    return stats.join(groups, GROUP, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", *GROUP)).drop("distance")
