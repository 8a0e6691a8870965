"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages but the last preserve the input schema.

Extra columns pass through regardless of name, and an empty corpus produces an empty result. The first stage drops
null or empty texts, and a null `lang` only excludes a document from language model training. Near-dedup keeps one
copy of duplicate rows. Ties are broken by the lowest id, with null ids sorted last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.llm.decontamination import decontaminate
from nearvote.llm.jobs import (
    SIMHASH_DISTANCE,
    SIMHASH_WORDS,
    is_held_out,
    packing_plan,
    read_table,
)
from nearvote.llm.language_id import UNDETERMINED_LANGUAGE, LanguageModel
from nearvote.llm.line_dedup import dedup_lines
from nearvote.llm.shuffles import store
from nearvote.llm.simhash import drop_near_duplicates

# Roughly the cosine similarity that a text in an unknown script reaches by chance.
MIN_LANGUAGE_SCORE = 0.05


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the `lang` column.

    If no language can be learned from the training data, keep every document that contains a letter.
    """
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    if not model.prototypes.any():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = model.predict(_wrap_columns(docs))
    return _unwrap_columns(
        scored_df.filter(
            (F.col("lang_pred") != UNDETERMINED_LANGUAGE)
            & (F.col("score") >= MIN_LANGUAGE_SCORE)
        )
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their lines as a result."""
    deduped_df = _unwrap_columns(
        dedup_lines(_wrap_columns(docs)).filter(
            "n_lines_removed < n_lines OR n_lines = 0"
        )
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *[f"`{name}`" for name in docs.columns]
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, SIMHASH_WORDS, SIMHASH_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the `benchmark` table under `sf_dir`."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table under `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _wrap_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the original row in a struct to avoid collisions with operator columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("original")
    )


def _unwrap_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("original").withField("text", F.col("text")).alias("row")
    ).select("row.*")
