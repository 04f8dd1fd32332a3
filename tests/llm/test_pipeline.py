"""Tests for the corpus pipeline stages, run on sample documents seeded with known cases."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count

import corpus_pipeline
from geotopics.llm import jobs
from geotopics.llm.mixing import train_domain_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import make_df, rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
# Each language uses a synthetic vocabulary.
SYLLABLES_BY_LANGUAGE = {
    "en": ["ba", "be"],
    "de": ["xu", "zy"],
    "fr": ["qa", "qo"],
    "es": ["mi", "no"],
}


def make_multilingual_df(spark, counts):
    langs = [lang for lang, count in counts.items() for _ in range(count)]
    records = [
        (n, generate_text(n, 50, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    return make_df(spark, "doc_id bigint, text string, lang string", records)


@pytest.fixture(scope="module")
def language_model(spark):
    docs = make_multilingual_df(spark, dict.fromkeys(SYLLABLES_BY_LANGUAGE, 500))
    return train_domain_model(docs, docs, list(SYLLABLES_BY_LANGUAGE), label_col="lang")


@pytest.fixture
def mixed_counts(spark, language_model, monkeypatch):
    """Return a function that mixes equal-length documents, mapping per-language input counts to output counts."""
    monkeypatch.setattr(jobs, "language_model", lambda *_: language_model)

    def run_mix(counts):
        return dict(
            rows(
                corpus_pipeline.mix(spark, make_multilingual_df(spark, counts), "")
                .groupBy("lang")
                .count()
            )
        )

    return run_mix


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    result_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_dfs = [spark.read.parquet(str(tmp_path / name)) for name in STAGE_NAMES]
    quality_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        {doc_id for (doc_id,) in rows(df, "doc_id")} for df in stage_dfs
    )
    columns = jobs.read_table(spark, sample_dir, "documents").columns
    assert [df.columns for df in stage_dfs] == [columns] * 4 + [
        [*columns, "shard", "slot"]
    ]
    assert (
        quality_ids > deduplicated_ids > decontaminated_ids > mixed_ids == sharded_ids
        and result_df.count() == len(sharded_ids)
    )

    labels = read_sample_table(sample_dir, "labels")
    assert sum(
        (row["doc_id"] in quality_ids) == row["quality"] for row in labels
    ) > 0.98 * len(labels)
    duplicate_groups = (
        jobs.simhash_groups(spark, sample_dir)
        .filter(col("doc_id").isin(quality_ids))
        .groupBy("component_id")
    )
    assert deduplicated_ids == {
        doc_id for _, doc_id in rows(duplicate_groups.min("doc_id"))
    }
    assert decontaminated_ids == deduplicated_ids - {
        row[0]
        for row in rows(
            jobs.benchmark_overlap(spark, sample_dir).filter("contaminated")
        )
    }
    word_counts = dict(
        rows(result_df.groupBy("lang").agg(F.sum(regexp_count("text", lit(r"\S+")))))
    )
    shares = {
        lang: count / sum(word_counts.values()) for lang, count in word_counts.items()
    }
    assert shares == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.05)


@pytest.mark.filterwarnings("error:the mix misses")
def test_corpus_matching_targets_is_not_downsampled(mixed_counts):
    counts = {"en": 500, "de": 190, "fr": 190, "es": 120}
    assert mixed_counts(counts) == pytest.approx(counts, rel=0.03)


@pytest.mark.filterwarnings("error:the mix misses")
def test_most_underrepresented_language_limits_output_size(mixed_counts):
    output_counts = mixed_counts({"en": 6000, "de": 900, "fr": 860, "es": 240})
    assert output_counts == pytest.approx(
        {"en": 1000, "de": 380, "fr": 380, "es": 240}, rel=0.1
    )


def test_missing_language_warns_and_preserves_other_languages(mixed_counts):
    counts = {"en": 500, "de": 190, "fr": 190}
    with pytest.warns(RuntimeWarning, match="misses its targets: es gets"):
        assert mixed_counts(counts) == pytest.approx(counts, rel=0.03)


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, sample_dir, name, stage, records
):
    docs = add_conflicting_columns(
        documents(spark, records),
        "score",
        "fingerprint",
        "contaminated",
        "rate",
        "size",
    )
    result_df = stage(spark, docs, sample_dir)
    assert result_df.columns == docs.columns + ["shard", "slot"] * (
        name == STAGE_NAMES[-1]
    )
    assert set(rows(result_df, "doc_id", "text", "score")) <= {
        (*record, "mine") for record in records
    }
