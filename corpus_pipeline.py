"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Null, empty and duplicate values are handled as
documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from keepstep.llm.copies import drop_duplicates
from keepstep.llm.documents import exclude_documents
from keepstep.llm.jaccard import group_similar
from keepstep.llm.mixing import resample_documents
from keepstep.llm.quality import classify_quality
from keepstep.llm.queries import encode_and_decode, read_table, build_weighted_mix
from keepstep.llm.storage import materialize


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is too high for their language. Rows with a null ID are kept."""
    return exclude_documents(
        docs,
        classify_quality(docs, read_table(spark, sf_dir, "labels")).where("NOT kept"),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest ID."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Rows with a null ID are kept."""
    return exclude_documents(docs, group_similar(docs).where("doc_id <> component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ID."""
    return resample_documents(docs, build_weighted_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of packed token IDs per document, with hashes of the IDs and the decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("quality", keep_fluent),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
