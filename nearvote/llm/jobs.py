"""Predefined jobs. Each runs one operator with production settings over a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.llm.chat_template import extract_loss_text, parse
from nearvote.llm.corpus import text_digest
from nearvote.llm.decontamination import find_contamination
from nearvote.llm.language_id import LanguageModel
from nearvote.llm.line_dedup import dedup_lines
from nearvote.llm.packing import pack_pieces
from nearvote.llm.quality import clean_documents
from nearvote.llm.reply_trees import turns_to_messages, format_branches
from nearvote.llm.secret_scan import BASE_RULES, find_secrets
from nearvote.llm.shuffles import apply_bloom_filter, store
from nearvote.llm.simhash import find_near_duplicates
from nearvote.llm.substring_dedup import remove_repeated_substrings
from nearvote.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from nearvote.llm.toxicity import ToxicityModel
from nearvote.sources.catalog import table_path

TOXICITY_THRESHOLD = 0.3
SIMHASH_WORDS, SIMHASH_DISTANCE = 4, 4
REPEAT_WINDOW_WORDS = 20
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 25% holdout split of documents, which is excluded from all model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels supply the positive examples and class prior over distinct texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    by_text = (
        docs.select("doc_id", text_digest())
        .join(labels.select("doc_id", "toxic"), "doc_id")
        .groupBy("digest")
    )
    prior = (
        by_text.agg(F.max(F.col("toxic") == 1).cast("int").alias("toxic"))
        .agg(F.avg("toxic"))
        .first()[0]
        or 0.0
    )
    toxic_ids = labels.filter("toxic = 1").select(
        "doc_id", F.xxhash64("doc_id").alias("lot")
    )
    candidates = apply_bloom_filter(
        docs.withColumn("lot", F.xxhash64("doc_id")), toxic_ids, "lot"
    )
    positives = store(candidates.join(toxic_ids, "doc_id", "left_semi"))
    scores = ToxicityModel.fit(positives, docs.filter(~is_held_out()), prior).score(
        docs
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select("doc_id", is_held_out(), "score", predicted.alias("predicted"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using prototypes fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    return model.predict(docs.select("doc_id", "text")).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching benchmark items and overlap spans for every document."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and assign each piece to a training sequence and offset."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each piece of `docs`, replacing its token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's secrets as `kind:start:end`, with counts and a digest of the `BASE_RULES` matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document- and line-level quality metrics, and flag whether each document passes the filters."""
    cleaned = clean_documents(read_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return cleaned.select(*leading_cols, *cleaned.drop(*leading_cols, "text").columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and return a digest of each document's remaining text."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), REPEAT_WINDOW_WORDS
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SIMHASH_WORDS, SIMHASH_DISTANCE
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation in `turns`, then hash the turns and loss text parsed back from the output."""
    chats = format_branches(turns_to_messages(turns)).select(
        "conv_id",
        parse(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(transcript, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
