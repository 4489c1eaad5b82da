"""Build an ordered training corpus from a directory of raw documents.

Each stage consumes the output of the previous one. All stages except the last preserve their
input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import MAX_SOURCE_SHARE, get_pseudonym_key, read_table
from orderlake.llm.decontamination import decontaminate
from orderlake.llm.fertility import drop_rejected
from orderlake.llm.mixing import compute_capped_weights, mix_sources
from orderlake.llm.pseudonyms import pseudonymise
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.llm.vocabularies import load_vocabularies
from orderlake.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the tokenizer fertility rules, including null and empty texts.

    Duplicate documents always get the same result.
    """
    return drop_rejected(docs, load_vocabularies())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents. Null texts are kept."""
    return _refresh_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null texts stay null."""
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return _refresh_char_counts(
        pseudonymise(nested_df, get_pseudonym_key(spark))
        .select(updated_row)
        .select("row.*")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the source mix in training order, dropping documents beyond each source's share.

    Adds the schedule columns, overwriting any with the same names. Null sources are treated as
    a single source.
    """
    mixed_df = mix_sources(docs, compute_capped_weights(docs, MAX_SOURCE_SHARE))
    return mixed_df.filter("in_mix").drop("in_mix").orderBy("position")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("pii", replace_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column is present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
