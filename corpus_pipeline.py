"""Build packed training sequences from raw documents.

The toxicity and quality filters run first because they score each document independently. They are
followed by near-duplicate removal, benchmark decontamination and sequence packing. Each stage's
output is materialized to shared storage, so losing an executor doesn't recompute earlier stages.

Every stage except the last filters rows and preserves all columns. Both classifiers are trained on
the data directory's labelled documents, so their predictions don't depend on earlier stages.
Null text is treated as empty, repeated rows count as duplicates, and empty input gives empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import (
    decontamination,
    jaccard_join,
    packing,
    quality,
    queries,
    toxicity,
)
from tripmart.llm.tables import read_table
from tripmart.session import build_session
from tripmart.workspace import materialize, new_temp_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier chain."""
    return toxicity.drop_toxic(docs, queries.toxicity_chain(spark, sf_dir))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier."""
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data directory's benchmark table."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids, their checksum and its sequence position."""
    return queries.with_checksums(
        packing.pack_pieces(docs, queries.corpus_tokenization())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data directory's documents and return the packed pieces."""
    temp_dir = new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    pieces = run(build_session(), args.data_dir)
    packing.assemble_sequences(pieces, pad_id=queries.EOS_TOKEN_ID).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
