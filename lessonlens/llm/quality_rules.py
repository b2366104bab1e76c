"""Quality rules: fixed limits, then robust multivariate outliers.

Every document is reduced to counts over its words and lines. Documents that
are too short or mostly repeat themselves fail the fixed limits. Of the others,
each group of one language and source gets a minimum-covariance-determinant
estimate: starting from medians, mean and covariance are taken from the three
quarters of its documents that lie nearest, again and again. Documents far from
their group's centre in Mahalanobis distance are rejected.

All work is done by Spark's own functions and aggregates, so a large group is
summed up task by task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.common import discard, read_corpus, stored

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
STEPS = 3
CORE = 0.75  # share of a group that mean and covariance are taken from
CORE_SCALE = 1.49  # makes the covariance of that share the group's, for four normal variables
# Standard deviations below which differences between documents do not matter:
# mean word length, then the square roots of the shares of symbols, repeated
# lines and repeated words. They keep near-constant statistics from rejecting.
FLOOR = {"word_length": 0.3, "symbols": 0.05, "dup_lines": 0.15, "repeats": 0.12}
FARTHEST = 6.0  # Mahalanobis distance of a kept document


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once for the row."""
    return F.element_at(F.transform(F.array(value), then), 1)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, k: F.coalesce(F.least(F.get(at, k + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("int"), lambda a, x: a + x)

    def twice(windows: Column) -> Column:
        same = F.filter(
            windows,
            lambda w, i: F.coalesce(F.get(windows, i + 1)["hash"] == w["hash"], F.lit(False))
            | F.coalesce(F.get(windows, i - 1)["hash"] == w["hash"], F.lit(False)),
        )
        return let(F.sort_array(F.transform(same, lambda w: w["at"])), covered)

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        hashed = F.transform(
            starts, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at"))
        )
        return F.when(F.size(w) < 3, F.lit(0)).otherwise(let(F.sort_array(hashed), twice))

    return let(words, windows)


def text_counts(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text, lang, source) with the counts that the rules use; null texts have none."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    measured = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(lines, F.size).cast("long").alias("n_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    return docs.select("doc_id", "lang", "source", "text", words_of(text).alias("words")).select(
        "doc_id", "lang", "source", measured.alias("m")
    ).select("doc_id", "lang", "source", "m.*")


def distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the group's centre, by its Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{name}")
        for j in range(i):
            rest = rest - F.col(f"factor_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"factor_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def with_factor(moments: DataFrame, names: list[str]) -> DataFrame:
    """Add the Cholesky factor of each group's covariance, its diagonal raised by FLOOR."""
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            value = CORE_SCALE * F.coalesce(F.col(f"cov_{b}_{a}"), F.lit(0.0))
            for k in range(j):
                value = value - F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}")
            value = F.sqrt(F.greatest(value + FLOOR[a] ** 2, F.lit(FLOOR[a] ** 2))) if i == j else value / F.col(f"factor_{j}_{j}")
            moments = moments.withColumn(f"factor_{i}_{j}", value)
    return moments.drop(*(f"cov_{b}_{a}" for i, a in enumerate(names) for b in names[: i + 1]))


def centres(vectors: DataFrame, names: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group of vectors (group, names)."""
    medians = vectors.groupBy("group").agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"mean_{n}") for n in names))
    start = {f"factor_{i}_{j}": F.lit(FLOOR[a] if i == j else 0.0) for i, a in enumerate(names) for j in range(i + 1)}
    found = stored(medians.withColumns(start), "group-centres")
    for _ in range(STEPS):
        placed = vectors.join(found, "group").select("group", *names, distance(names).alias("d"))
        # Stored first, so that Spark knows how few groups there are and doesn't gather a large one.
        edge = stored(placed.groupBy("group").agg(F.percentile_approx("d", CORE, 1000).alias("edge")), "group-edges")
        core = placed.join(edge, "group").where("d <= edge")
        moments = core.groupBy("group").agg(
            *(F.avg(n).alias(f"mean_{n}") for n in names),
            *(F.covar_pop(b, a).alias(f"cov_{b}_{a}") for i, a in enumerate(names) for b in names[: i + 1]),
        )
        found = stored(with_factor(moments, names), "group-centres", replaces=found)
        discard(edge)
    return found


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each of docs (doc_id, text, lang, source).

    ``base_failed`` marks documents of fewer than 50 words, or with more than
    half of their words in repeated three-word windows. ``kept`` is false for
    these and for outliers of their language and source; nulls there form
    groups of their own. Repeated rows are judged alike and all returned.
    """
    words = F.greatest("n_words", F.lit(1))
    group = F.concat_ws("\x01", F.coalesce("lang", F.lit("\x02")), F.coalesce("source", F.lit("\x02")))
    counts = stored(
        text_counts(docs)
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .select(
            "*",
            group.alias("group"),
            (F.col("word_chars") / words).alias("word_length"),
            F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbols"),
            F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_lines"),
            F.sqrt(F.col("n_repeat_words") / words).alias("repeats"),
        ),
        "text-counts",
    )
    names = list(FLOOR)
    found = centres(counts.where("NOT base_failed").select("group", *names), names)
    near = F.coalesce(distance(names) <= FARTHEST**2, F.lit(False))
    return counts.join(found, "group", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & near).alias("kept"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return quality_rules(read_corpus(spark, data_dir, "documents"))
