"""From raw documents to packed training sequences, one stored table per stage.

Poor texts go first, then exact and near copies; the rest is mixed to the target
language shares and packed. Every stage but the last returns the columns of the
documents, so a stage can be left out, run again or inspected alone. Each stage's
result must be stored before the next one starts, which frees its work tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import exact_duplicates, mixing, near_duplicates, packing, quality, tables


@tables.pipeline_stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.good_documents(docs, tables.read(spark, sf_dir, "labels"))


@tables.pipeline_stage
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.without_copies(docs)


@tables.pipeline_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


@tables.pipeline_stage
def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that languages meet their shares; each stays at least once."""
    return mixing.mixed(docs, mixing.language_labels(spark, sf_dir), mixing.LANGUAGE_SHARES, least=1.0)


@tables.pipeline_stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens with the places of their documents."""
    return packing.join_pieces(packing.pack(docs, packing.default_tokenizer(), keep_ids=True))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("language mix", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    folder = tables.run_folder(spark, "corpus")
    docs = tables.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    tables.free_last_stage(spark)
    return docs
