"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source weighting.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.

Every stage treats null text as empty, never truncates text, passes through all columns regardless of name, and returns
empty output for empty input. Duplicate rows are kept or dropped together until exact dedup retains one of them. Texts
with no words are never near duplicates, are never contaminated and have zero weight in the mix.
"""

from pyspark.sql import DataFrame, SparkSession

from rentyield.llm import (
    decontamination,
    exact_dedup,
    jobs,
    mixing,
    near_dedup,
    toxicity,
)
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.fit_default_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share; ``copy`` indexes repeated documents."""
    return mixing.materialize_sample(docs, jobs.plan_mix(docs), covers_docs=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
