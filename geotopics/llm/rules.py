"""Quality rules: two fixed thresholds, plus robust outlier detection per language and source.

Uses only built-in Spark functions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from geotopics.llm.columns import bind_once, text_or_empty, with_struct_fields
from geotopics.llm.robust import RobustGaussian, chi_square_quantile
from geotopics.plans.joins import LookupTable, lookup_join
from geotopics.plans.lineage import materialize_as_table

# SQL expressions for the transformed statistics, each mapped to a deviation considered normal in any cohort.
# Document length is deliberately excluded: being long does not indicate low quality.
STATISTICS = {
    "ln(word_chars / n_words)": 0.06,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 8


def add_text_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add counts over each full text, replacing input columns of the same names. Null texts get all zeros.

    Words are split on ASCII whitespace. The counts are `n_words`, `n_distinct_words`, `word_chars` (code
    points in words), `n_symbols` (any of `#*$%&|<>`), `n_capitals`, `n_lines` (non-blank), `n_dup_lines`
    (duplicates of an earlier line) and `n_repeat_words` (words in an 8-gram that occurs more than once).
    """
    text = text_or_empty(text_col)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(array_distinct(words)),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return with_struct_fields(
        docs,
        bind_once(
            all_words,
            lambda words: bind_once(
                all_lines, lambda lines: build_counts(words, lines)
            ),
        ),
    )


def apply_quality_rules(
    docs: DataFrame,
    *,
    by: Sequence[str] = ("lang", "source"),
    min_words: int = 20,
    max_repeat_percent: float = 30,
    statistics: Mapping[str, float] = STATISTICS,
    support: float = 0.75,
    confidence: float = 0.9999,
    min_cohort: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, `by` columns, `add_text_statistics` counts, `base_failed`, `distance` and `kept`.

    A text fails the base rules if it has fewer than `min_words` words (including null and empty texts) or
    more than `max_repeat_percent` repeated words. Every other text gets the Mahalanobis `distance` of its
    `statistics` from its cohort's robust fit, and is kept unless that distance falls outside the
    `confidence` region of a normal distribution.

    A cohort is the set of passing rows with the same `by` values, using null-safe equality. Rows with identical
    statistics count once per cohort, so heavily duplicated texts cannot skew the fit. Cohorts with fewer than
    `min_cohort` rows fall back to a coarser grouping, dropping `by` columns from right to left. If the whole
    table is too small, `distance` is null and only the base rules apply. Other input columns are ignored.
    """
    text_stats = materialize_as_table(
        add_text_statistics(docs.select(id_col, *by, text_col), text_col=text_col).drop(
            text_col
        )
    )
    too_short = col("n_words") < max(min_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    checked = text_stats.withColumn("base_failed", too_short | too_repetitive)

    passed = ~col("base_failed")
    group_values = array(*(col(name).cast("string") for name in by)).cast(
        "array<string>"
    )
    cohort_keys = array(
        *(
            xxhash64(to_json(F.slice(group_values, 1, size)))
            for size in range(len(by), -1, -1)
        )
    )
    features = {
        f"x{i}": when(passed, expr(sql).cast("double"))
        for i, sql in enumerate(statistics)
    }
    with_features = checked.withColumns(
        {"cohorts": cohort_keys, "own": when(passed, cohort_keys[0]), **features}
    )

    distinct_features = materialize_as_table(
        with_features.filter(passed).select("own", "cohorts", *features).distinct()
    )
    reference_cohorts = LookupTable(
        _resolve_reference_cohorts(distinct_features, min_cohort)
    )
    members = distinct_features.select(explode("cohorts").alias("cohort"), *features)
    vectors = materialize_as_table(
        lookup_join(
            members,
            reference_cohorts.rows.select("cohort").distinct(),
            ["cohort"],
            "left_semi",
        )
    )
    gaussian = RobustGaussian(list(statistics.values()), support)
    cohort_fits = lookup_join(reference_cohorts.rows, gaussian.fit(vectors), ["cohort"])

    with_fits = lookup_join(with_features, cohort_fits, ["own"], "left")
    scored = with_fits.select(
        *checked.columns, sqrt(F.abs(gaussian.squared_distance())).alias("distance")
    )
    is_outlier = (
        col("distance") > chi_square_quantile(confidence, len(statistics)) ** 0.5
    )
    return scored.withColumn("kept", passed & ~coalesce(is_outlier, lit(False)))


def _resolve_reference_cohorts(features: DataFrame, min_cohort: int) -> DataFrame:
    """Map each finest-grained cohort (`own`) to the most specific enclosing `cohort` with enough rows, possibly itself."""
    sizes = features.groupBy("own", "cohorts").count()
    levels = sizes.select(
        "own", "count", posexplode("cohorts").alias("width", "cohort")
    )
    large_cohorts = (
        levels.groupBy("cohort")
        .agg(F.sum("count").alias("rows"))
        .filter(col("rows") >= min_cohort)
    )
    eligible_levels = lookup_join(levels, large_cohorts, ["cohort"], "left_semi")
    return eligible_levels.groupBy("own").agg(min_by("cohort", "width").alias("cohort"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, the n-grams are sorted so that duplicates are adjacent.
    """
    ngram_starts = sequence(lit(1), F.size(words) - _REPEAT_WINDOW + 1)
    hashes = transform(
        ngram_starts, lambda start: xxhash64(F.slice(words, start, _REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, _REPEAT_WINDOW), " ").alias("words"),
            start.alias("first"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return (get(ngrams, i - 1)["words"] == ngram["words"]) | (
                get(ngrams, i + 1)["words"] == ngram["words"]
            )

        return sort_array(
            transform(F.filter(ngrams, has_duplicate), lambda ngram: ngram["first"])
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    return (
        when(F.size(words) <= _REPEAT_WINDOW, 0)
        .when(F.size(array_distinct(hashes)) == F.size(words) - _REPEAT_WINDOW + 1, 0)
        .otherwise(
            bind_once(
                bind_once(
                    sort_array(transform(ngram_starts, build_ngram)),
                    find_repeated_starts,
                ),
                count_covered_words,
            )
        )
    )
