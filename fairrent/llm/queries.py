"""Queries that run each corpus operator on a full table, as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.llm import (
    embedding_dedup,
    fertility,
    language_id,
    lm_scoring,
    minhash,
    mixing,
    packing,
    pii,
    token_files,
)
from fairrent.llm.tokenizing import Vocabulary
from fairrent.runtime import new_scratch_path, materialize_as_parquet

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_sequence_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence, with token ids and a checksum."""
    vocabulary = Vocabulary.load(WORD_VOCABULARY)
    return _with_checksum(
        packing.split_documents(docs, vocabulary, SEQUENCE_TOKENS, end_id=1)
    )


def lattice_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir)
    return lm_scoring.score_documents(
        docs, Vocabulary.load(PIECE_VOCABULARY), _is_held_out(7)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    weighted_docs = materialize_as_parquet(
        mixing.weigh_documents(read_table(spark, data_dir))
    )
    return mixing.mix(weighted_docs, SOURCE_WEIGHTS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "quality",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    return packing.pack_pieces(
        build_sequence_pieces(read_table(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's position, size and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    token_files.write_token_files(
        read_table(spark, data_dir), output_dir, vocabulary, end_id=0
    )
    return _with_checksum(token_files.read_documents(spark, output_dir)).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-matched PII spans, plus all spans as text."""
    docs = read_table(spark, data_dir)
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.find_spans(docs, pii.fit_classifier(docs)).select(
        "doc_id",
        *(
            count_rule_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality filter result and underlying token metrics."""
    vocabularies = [Vocabulary.load(PIECE_VOCABULARY), Vocabulary.load(BYTE_VOCABULARY)]
    evaluated = fertility.evaluate_quality(read_table(spark, data_dir), vocabularies)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    metric_cols = [band.measure for band in fertility.TOLERANCE_BANDS]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "script", *metric_cols, "outside"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and duplicate cluster at a cosine threshold of 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate cluster at a Jaccard threshold of 0.8 on word bigrams."""
    return minhash.find_near_duplicates(
        read_table(spark, data_dir), minhash.MinHash(shingle_words=2)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_table(spark, data_dir).withColumn("held_out", _is_held_out(4))
    model = language_id.fit_language_model(docs.where("NOT held_out"))
    return language_id.identify_languages(docs, model, keep=["doc_id", "held_out"])


def _is_held_out(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 2


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids"))
