"""URL filtering by rules, falling back to the likelihood ratio of two character-level language models.

One model is trained on the URLs that the rules allow and the other on those that they block. Both are
Markov models that interpolate all orders up to a limit with Witten-Bell smoothing, so rarely observed long
contexts get little weight. The models are stored as DataFrames and use only built-in Spark functions.
"""

import math
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    lower,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from geotopics.llm.columns import (
    bind_once,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from geotopics.plans.joins import lookup_join, spread
from geotopics.plans.lineage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 128
_FOLDS = 5
_MIN_VARIANCE = 1e-4


def match_rules(
    pages: DataFrame, rules: Mapping[str, str], *, url_col: str = "url"
) -> DataFrame:
    """Add each URL's `host` (A-Z lower-cased), `path` and matching `rule` (null if none matches).

    `rules` maps a host and path, such as `example.org/news/`, to `allow` or `block`. A rule matches its host
    and all subdomains by path prefix. The longest rule takes precedence, and ties go to the blocking rule.
    A null URL, or one without `://`, has an empty host and path. Existing columns with these names are replaced.
    The rules are inlined in the query plan, which suits a hand-maintained list but not millions of rules.
    """
    if any(
        verdict not in (ALLOW, BLOCK) or not rule.partition("/")[0]
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            f"each rule must name a host and map to {ALLOW!r} or {BLOCK!r}"
        )
    url = text_or_empty(url_col)
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = with_struct_fields(
        pages,
        struct(
            host.alias("host"), regexp_extract(url, _HOST_AND_PATH, 2).alias("path")
        ),
    )

    def match_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(f".{domain.lower()}")
        return when(in_domain & col("path").startswith(slash + path_prefix), rule)

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] == ALLOW, rule)
    )
    return parsed.withColumn(
        "rule", coalesce(*map(match_rule, rules_by_priority), lit(None).cast("string"))
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    *,
    order: int = 5,
    block_threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Apply `match_rules` and add `log_ratio`, `block_probability` and `verdict` to every row.

    `log_ratio` is the per-character log-likelihood under the block model minus that under the allow model,
    with contexts of up to `order` characters. A fifth of the rule-matched URLs are held out of training to
    calibrate it as a probability. A matching rule sets the verdict. Otherwise, the verdict is `block` if
    the probability exceeds `block_threshold`.

    If either model has no training data, or a URL has no host, both scores are null and only a rule can
    block the URL. Duplicate rows get identical results. Existing columns with these names are replaced.
    """
    join_key = unique_column_name(pages, "key")
    matched = match_rules(
        pages.withColumn(join_key, _normalize_url(url_col)), rules, url_col=url_col
    )
    is_blocked = col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    rule_verdict = when(
        col("rule").isNotNull(), when(is_blocked, BLOCK).otherwise(ALLOW)
    )

    # Deduplicate normalized URLs so that a frequently crawled page neither skews a task nor dominates the models.
    label_flags = (
        F.max(rule_verdict.eqNullSafe(label).cast("long")).alias(label)
        for label in (ALLOW, BLOCK)
    )
    distinct_urls = (
        matched.filter(col("host") != "")
        .groupBy(col(join_key).alias("spelling"))
        .agg(*label_flags)
    )
    is_held_out = pmod(xxhash64("spelling"), lit(_FOLDS)) == 0
    urls = materialize(
        spread(distinct_urls, "spelling").withColumn("held_out", is_held_out)
    )

    ratios = materialize(
        compute_log_likelihood_ratios(urls, urls.filter(~col("held_out")), order)
    )
    slope, intercept = _fit_calibration(ratios.filter("held_out"))
    if not all(urls.filter(~col("held_out")).agg(F.max(ALLOW), F.max(BLOCK)).first()):
        ratios = ratios.limit(0)

    keyed = matched.drop("log_ratio").withColumn(join_key, _digest(join_key))
    scored = lookup_join(
        keyed,
        ratios.select(col("digest").alias(join_key), "log_ratio"),
        [join_key],
        "left",
    ).drop(join_key)
    probability = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    verdict = coalesce(
        rule_verdict, when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.withColumns({"block_probability": probability, "verdict": verdict})


def compute_log_likelihood_ratios(
    urls: DataFrame, training: DataFrame, order: int
) -> DataFrame:
    """Replace each distinct normalized URL (`spelling`) in `urls` with its `digest` and per-character `log_ratio`.

    The `allow` and `block` columns of `training` hold each URL's training count for the respective model.
    """
    suffixes = transform(
        sequence(lit(1), lit(order + 1)), lambda length: right(col("longest"), length)
    )
    context = left(col("gram"), F.length("gram") - 1).alias("context")
    label_sums = [F.sum(label).alias(label) for label in (ALLOW, BLOCK)]
    max_order_counts = (
        training.withColumn("longest", explode(_character_ngrams(order)))
        .groupBy("longest")
        .agg(*label_sums)
    )
    ngram_counts = materialize(
        max_order_counts.withColumn("gram", explode(suffixes))
        .groupBy("gram")
        .agg(*label_sums)
    )
    context_counts = ngram_counts.groupBy(context).agg(
        *(F.sum(label).alias(f"{label}_total") for label in (ALLOW, BLOCK)),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in (ALLOW, BLOCK)),
    )

    url_ngrams = urls.withColumn("digest", _digest("spelling")).withColumn(
        "longest", explode(_character_ngrams(order))
    )
    query_ngrams = (
        url_ngrams.select("longest")
        .distinct()
        .select("longest", posexplode(suffixes).alias("order", "gram"))
    )
    with_counts = lookup_join(
        query_ngrams.withColumn("context", context), ngram_counts, ["gram"], "left"
    )
    ngram_stats = (
        lookup_join(with_counts, context_counts, ["context"], "left")
        .drop("gram", "context")
        .fillna(0)
    )
    order_stats = struct("order", ALLOW, BLOCK, *context_counts.columns[1:])
    stats_by_ngram = ngram_stats.groupBy("longest").agg(
        sort_array(collect_list(order_stats)).alias("levels")
    )
    ngram_log_ratios = stats_by_ngram.select(
        "longest", log(_witten_bell(BLOCK) / _witten_bell(ALLOW)).alias("gain")
    )

    passthrough_cols = [name for name in urls.columns if name != "spelling"]
    scored = lookup_join(url_ngrams.drop("spelling"), ngram_log_ratios, ["longest"])
    return scored.groupBy("digest", *passthrough_cols).agg(
        avg("gain").alias("log_ratio")
    )


def _normalize_url(url_col: str) -> Column:
    """Normalize a URL for the models: strip the scheme, lower-case it and replace every digit with 0."""
    return translate(
        lower(regexp_extract(text_or_empty(url_col), "(?s)://(.*)", 1)),
        "123456789",
        "0" * 9,
    )


def _digest(url_col: str) -> Column:
    return unhex(md5(url_col))


def _character_ngrams(order: int) -> Column:
    """Return an n-gram with `order` characters of context for each character of `spelling` and the end marker."""

    def build_ngrams(characters: Column) -> Column:
        starts = sequence(lit(1), size(characters) - order)
        return transform(
            starts, lambda start: array_join(F.slice(characters, start, order + 1), "")
        )

    return bind_once(
        split(concat(lit(_START * order), "spelling", lit(_END)), ""), build_ngrams
    )


def _witten_bell(label: str) -> Column:
    """Return the Witten-Bell smoothed probability, interpolating from the shortest context to the longest.

    Each context weights the lower-order estimate by its number of distinct successors.
    """

    def interpolate(lower_order_prob: Column, order_stats: Column) -> Column:
        total = order_stats[f"{label}_total"]
        distinct_successors = order_stats[f"{label}_kinds"]
        return when(
            total > 0,
            (order_stats[label] + distinct_successors * lower_order_prob)
            / (total + distinct_successors),
        ).otherwise(lower_order_prob)

    return aggregate("levels", lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate)


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that map a log ratio to log-odds, using two Gaussians with pooled variance.

    If a class is missing from the held-out URLs, or the blocked mean does not exceed the allowed mean,
    the ratio is used as log-odds unchanged.
    """
    class_ratios = (when(col(label) > 0, col("log_ratio")) for label in (ALLOW, BLOCK))
    moments = (
        struct(count(ratio), avg(ratio), var_pop(ratio)) for ratio in class_ratios
    )
    (allow_count, allow_mean, allow_var), (block_count, block_mean, block_var) = (
        held_out.agg(*moments).first()
    )
    if not allow_count or not block_count or block_mean <= allow_mean:
        return 1.0, 0.0
    pooled_var = (allow_count * allow_var + block_count * block_var) / (
        allow_count + block_count
    )
    slope = (block_mean - allow_mean) / max(pooled_var, _MIN_VARIANCE)
    return (
        slope,
        math.log(block_count / allow_count) - slope * (allow_mean + block_mean) / 2,
    )
