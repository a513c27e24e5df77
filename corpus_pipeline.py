"""From raw documents to piece ids for training: filter, deduplicate twice, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages except the last preserve the input columns. The first stage drops null and empty texts, and the
second drops duplicate rows. See the operators in ``shapescan.llm`` for how each stage handles such rows
when run on its own.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER [--resume]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shapescan.llm.exact_dedup import drop_exact_duplicates
from shapescan.llm.mixing import mix_sources
from shapescan.llm.quality import filter_by_quality
from shapescan.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, build_quality_rules
from shapescan.llm.segmentation import sample_segmentations
from shapescan.llm.simhash import drop_near_duplicates
from shapescan.llm.storage import resolve_tokenizer_path
from shapescan.plans.staging import scratch_path, scratch_scope
from shapescan.session import create_session
from shapescan.sources.files import Location
from shapescan.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return filter_by_quality(docs, build_quality_rules(spark, docs, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents to match each source's target share of words."""
    mixed_df = mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations for each row of the mixed corpus."""
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_dedup", dedup_near),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in scratch storage and return the final stage's output."""
    return run_pipeline(spark, sf_dir, scratch_path(spark, "pipeline"))


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str, resume: bool = False
) -> DataFrame:
    """Run the stages in order, writing each to a subdirectory of ``output_dir`` that the next stage reads.

    With ``resume``, reuse the output of the leading stages completed by a previous run; the input tables must
    not have changed since. Any other non-empty stage directory raises ``FileExistsError`` and is left untouched.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = f"{output_dir}/{stage_name}"
        existing_files = Location(spark, path).names()
        resume = resume and "_SUCCESS" in existing_files
        if not resume:
            if existing_files:
                raise FileExistsError(
                    f"{path} is not empty; remove it or choose another output folder"
                )
            with scratch_scope(spark):
                stage_fn(spark, docs, sf_dir).write.parquet(path, mode="append")
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder that holds documents.parquet and, optionally, labels.parquet",
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    arguments = parser.parse_args()
    run_pipeline(create_session(), arguments.tables, arguments.output, arguments.resume)
