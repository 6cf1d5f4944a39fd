"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII redaction, mixing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory with documents.parquet and benchmark.parquet.
Every stage processes the full text, treats null text as empty, passes other columns through regardless of name, and
returns no rows for empty input. Duplicate rows count as separate documents, but near-duplicate removal keeps only one.

    python corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.mixing import mix_documents, round_robin_weights
from tillroll.llm.pii.model import default_detector
from tillroll.llm.pii.redaction import redact_pii
from tillroll.llm.quality import filter_quality
from tillroll.llm.queries import SOURCE_WEIGHTS, read_table
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.session import build_session
from tillroll.sources import tables
from tillroll.sources.files import Location
from tillroll.sources.scratch import make_scratch_path, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or mostly non-prose."""
    return filter_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]. No documents are dropped."""
    return redact_pii(docs, default_detector(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, and assign them to shards."""
    return mix_documents(docs, round_robin_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training mix.

    Each stage writes a Parquet table named after it under `output` (scratch space by default), which the next stage
    reads as input. An interrupted run resumes after the last completed stage, unless the inputs have changed.
    Extra columns pass through all stages, and empty input produces an empty mix.
    """
    output_dir = output or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    lineage = [
        Location(spark, f"{sf_dir}/{name}.parquet").signature()
        for name in ("documents", "benchmark")
    ]
    for name, stage in STAGES:
        version = tables.find_latest_version(spark, f"{output_dir}/{name}")
        if version is None or version.notes.get("made_from") != lineage:
            with scratch_scope(spark):
                version = tables.publish_version(
                    stage(spark, docs, sf_dir),
                    f"{output_dir}/{name}",
                    notes={"made_from": lineage},
                )
        docs, lineage = version.read(), [version.path()]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder in which to store each stage")
    request = parser.parse_args()
    run(build_session(), request.data, request.output).groupBy("source").sum(
        "mix_words"
    ).orderBy("source").show()
