"""Jobs that run each operator with production parameters on the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `pages`
(page_id, url) and `benchmark` (item_id, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from geotopics.llm.columns import text_or_empty
from geotopics.llm.decontamination import find_overlaps
from geotopics.llm.ftrl import TextClassifier
from geotopics.llm.mixing import (
    DomainModel,
    assign_rates,
    fit_mixture,
    train_domain_model,
)
from geotopics.llm.pii import find_personal_data, train_span_model
from geotopics.llm.pii_examples import generate_synthetic_examples
from geotopics.llm.pii_spans import STRICT_KINDS
from geotopics.llm.quality import score_quality, train_quality_model
from geotopics.llm.rules import apply_quality_rules
from geotopics.llm.sharding import assign_shards, text_size
from geotopics.llm.simhash import find_near_duplicate_groups
from geotopics.llm.tokens import count_tokens, load_vocabulary
from geotopics.llm.toxicity import score_toxicity, train_severity_model
from geotopics.llm.urls import ALLOW, BLOCK, classify_urls
from geotopics.plans.joins import repartition_if_small

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 16
# Thresholds on the number of distinct abusive words that grade a flagged text as mild (1), strong (2) or severe (3).
ESCALATE_AT = (4, 7)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the 25% holdout split, whose labels are never used for training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def quality_model(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train the quality classifier on the labelled documents in `data_dir`."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def language_model(spark: SparkSession, data_dir: str) -> DomainModel:
    """Train the domain classifier on the language tags of the documents in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    return train_domain_model(
        docs, docs.filter(~held_out()), list(LANGUAGE_WEIGHTS), label_col="lang"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets the threshold to be kept."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out(), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal, and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (harmless) to 3, and whether it is predicted to be toxic."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = train_severity_model(
        docs, labels.filter(~held_out()), label_col="toxic", escalate_at=ESCALATE_AT
    )
    return score_toxicity(docs, model).select(
        "doc_id", "severity", "grade", "toxic_probability", "toxic"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the URL classifier when no rule matches."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that achieve the target language mix at the same corpus size."""
    docs = read_table(spark, data_dir, "documents")
    rates = assign_rates(
        docs, fit_mixture(docs, language_model(spark, data_dir), LANGUAGE_WEIGHTS)
    )
    posteriors = (
        col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(LANGUAGE_WEIGHTS)
    )
    return rates.select(
        "doc_id", "source", "domain", *posteriors, "n_tokens", "rate", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    vocabulary = load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    counts = count_tokens(
        repartition_if_small(read_table(spark, data_dir, "documents")), vocabulary
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matching item ids."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    digest = sha2(array_join(sort_array(col("items").cast("array<string>")), ","), 256)
    n_items = size("items").cast("long").alias("n_items")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, and whether they are within the normal range for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = apply_quality_rules(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum for readers to verify it. No text is shuffled.

    Shards are balanced by `bytes`. This strategy does not plan for adding a shard, so `grown_shard` is null.
    """
    text = text_or_empty("text")
    summary_cols = (
        text_size().alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("group"),
    )
    records = read_table(spark, data_dir, "documents").select("doc_id", *summary_cols)
    assignments = assign_shards(records, SHARDS, col("size"), col("group"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the strict spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_personal_data(
        repartition_if_small(docs), train_span_model(generate_synthetic_examples(docs))
    )
    strict_spans = F.filter("spans", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(strict_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
