"""A five-stage pipeline that turns raw documents into a sharded training corpus.

Each stage takes the session, the previous stage's output, and the data directory, from which it reads
labelled documents or the benchmark. All stages except the last preserve the input schema.
Null text is treated as empty, rows with null or duplicate ids are evaluated by their text, and empty
input produces empty output. See each operator's docstring for details.
"""

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession

from geotopics.llm import jobs
from geotopics.llm.decontamination import drop_contaminated
from geotopics.llm.mixing import fit_mixture, resample
from geotopics.llm.quality import filter_by_quality
from geotopics.llm.sharding import shard_documents
from geotopics.llm.simhash import drop_near_duplicates
from geotopics.plans.lineage import new_scratch_path
from geotopics.session import build_session

# Warn if a language misses its target by more than this fraction of the mixture's tokens.
MIX_TOLERANCE = 0.005


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return filter_by_quality(docs, jobs.quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weights, only as much as the scarcest language requires.

    Documents are never upsampled. Unreachable targets, such as that of a missing language, emit a `RuntimeWarning`.
    """
    model = jobs.language_model(spark, sf_dir)
    mixture = fit_mixture(docs, model, jobs.LANGUAGE_WEIGHTS, size=None, max_rate=1)
    if missed := mixture.missed(MIX_TOLERANCE):
        details = (
            f"{name} gets {mixture.expected[name]:.0f} tokens, not {mixture.wanted[name]:.0f}"
            for name in missed
        )
        warnings.warn(
            f"the mix misses its targets: {'; '.join(details)}",
            RuntimeWarning,
            stacklevel=2,
        )
    return resample(docs, mixture)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and `slot`."""
    return shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the sharded corpus.

    Each stage is written as Parquet to `<out_dir>/<name>` and read back by the next, so losing an executor
    only requires rerunning its tasks. `out_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_root = out_dir or new_scratch_path(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_root}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the output of each stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.out)


if __name__ == "__main__":
    main()
