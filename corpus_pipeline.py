"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), fits any model it needs on its own input and returns a
DataFrame. All but the last return the ``documents`` schema and drop any extra columns, regardless
of name. An empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.llm import language_id, minhash, mixing, packing, pii
from fairrent.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_table,
    build_sequence_pieces,
)
from fairrent.runtime import materialize_as_parquet
from fairrent.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are under half in every labelled language.

    A null ``lang`` is filled with the prediction. If no document is labelled, every text with a
    letter is kept as ``und``. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    filtered_df = language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )
    return filtered_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (0.8 similarity, five-word shingles).

    Texts without words and rows with a null id are all kept. Rows that share an id are
    deduplicated to one.
    """
    return minhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are kept; null texts stay null."""
    docs = docs.select(DOCUMENT_COLUMNS)
    masked_df = pii.redact(docs, pii.fit_classifier(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights at the same corpus size, with up to three copies per document.

    A null source is treated as its own source, and a null text has size 0.
    """
    mixed_df = mixing.mix(
        mixing.weigh_documents(docs, keep=DOCUMENT_COLUMNS), SOURCE_WEIGHTS
    )
    return mixing.repeat_documents(mixed_df).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, duplicates included, with its token ids and position.

    A null text becomes a single end token. ``packing.assemble_sequences`` concatenates the pieces
    into complete sequences.
    """
    return packing.pack_pieces(build_sequence_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.input)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
