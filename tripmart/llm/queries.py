"""Queries that apply the text operators to a data directory's tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tripmart.llm import (
    chat,
    decontamination,
    jaccard_join,
    packing,
    quality,
    token_files,
    toxicity,
)
from tripmart.llm.tables import read_table
from tripmart.llm.tokens import TokenizerConfig, resolve_tokenizer_path
from tripmart.llm.training import is_held_out, labelled_texts
from tripmart.workspace import new_temp_path

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def corpus_tokenization() -> TokenizerConfig:
    """Return the tokenizer configuration for the corpus."""
    return TokenizerConfig(resolve_tokenizer_path(VOCABULARY_FILE), EOS_TOKEN_ID)


def with_checksums(df: DataFrame) -> DataFrame:
    """Insert ``ids_crc32`` in place of the binary ``ids`` column and move ``ids`` to the end."""
    checksum = crc32("ids").alias("ids_crc32")
    return df.select(
        *(checksum if name == "ids" else name for name in df.columns), "ids"
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(col("doc_id")))
    documents = read_table(spark, data_dir, "documents")
    return quality.train_quality_model(labelled_texts(documents, labels, ["quality"]))


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Train a classifier chain on the toxicity categories, followed by the ``toxic`` label."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = toxicity.with_weak_labels(labelled_texts(documents, labels, ["toxic"]))
    return toxicity.train_chain(examples, [*toxicity.CATEGORY_WORDS, "toxic"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which has the highest coverage."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.contamination_report(
        documents, read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.cluster_documents(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4,096-token training sequences."""
    documents = read_table(spark, data_dir, "documents")
    return with_checksums(packing.pack_pieces(documents, corpus_tokenization())).drop(
        "ids"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read them back as one row per document."""
    output_dir = new_temp_path(spark, "token_files")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, output_dir, corpus_tokenization())
    return with_checksums(token_files.read_token_files(spark, output_dir)).drop("ids")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping duplicates and prefixes of other conversations."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        quality.quality_score(documents, quality_model(spark, data_dir)).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category toxicity probabilities and overall ``toxic`` flag."""
    documents = read_table(spark, data_dir, "documents")
    chain = toxicity_chain(spark, data_dir)
    scored = documents.select("doc_id", toxicity.toxicity(documents, chain).alias("p"))
    return scored.select(
        "doc_id",
        (col("p.toxic") >= toxicity.TOXICITY_THRESHOLD).alias("toxic"),
        *(col("p")[category].alias(f"p_{category}") for category in chain.links),
    )
