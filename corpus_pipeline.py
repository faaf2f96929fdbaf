"""Build a sharded training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. All stages accept nulls in any column, duplicate rows and empty tables, process texts without
truncation, and preserve the input columns regardless of their names. The last stage adds ``shard`` and ``slot``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.mixing import assign_cyclic_weights, mix
from ordermill.llm.quality import drop_low_quality
from ordermill.llm.queries import read_table
from ordermill.llm.sharding import assign_shards, write_shards
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.session import build_session
from ordermill.storage import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match cyclic source weights 1, 2, 3. Texts without words are dropped."""
    return mix(docs, assign_cyclic_weights(docs), share=1.0, max_repeats=3)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique slot in one of 16 shards balanced by byte size."""
    return assign_shards(docs, shards=16)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor recomputes at most the
    current stage. Each output is deleted once the next is written, and the last one when the application ends.
    """
    docs = read_table(spark, sf_dir)
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        with previous_scratch:
            current_scratch = Scratch(spark)
            docs = current_scratch.store(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus"), args.tables), args.shards)


if __name__ == "__main__":
    main()
