"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its result is
materialized as Parquet on shared storage, so losing an executor never recomputes an earlier stage.

The first stage drops null and empty texts. If passed to later stages, they are left unchanged, treated as
duplicates of each other, and packed as a single end-of-document token. Duplicate rows remain until the third
stage deduplicates them, breaking ties by lowest id. Extra columns pass through regardless of name, and empty
input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.decontamination import drop_contaminated_documents
from loanloom.llm.language import drop_unidentified
from loanloom.llm.line_dedup import drop_frequent_lines
from loanloom.llm.packing import pack_documents
from loanloom.llm.queries import (
    BENCHMARK_WINDOW,
    BOILERPLATE_OPTIONS,
    NEAR_DUPLICATE_OPTIONS,
    PACKING_OPTIONS,
    default_tokenizer_path,
    read,
)
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.session import build_session
from loanloom.sources.workspace import materialize, release_shuffles


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages found in the labelled documents."""
    return drop_unidentified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from every document and recompute ``n_chars`` if the column exists."""
    cleaned_df = drop_frequent_lines(docs, **BOILERPLATE_OPTIONS)
    if "n_chars" not in cleaned_df.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars",
        F.coalesce(
            F.length("text").cast(cleaned_df.schema["n_chars"].dataType), "n_chars"
        ),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_OPTIONS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with an item in the ``benchmark`` table."""
    return drop_contaminated_documents(
        docs, read(spark, sf_dir, "benchmark"), window=BENCHMARK_WINDOW
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per segment with its token ids and their checksum."""
    return pack_documents(docs, default_tokenizer_path(), **PACKING_OPTIONS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_shuffles(spark)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output-dir", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
