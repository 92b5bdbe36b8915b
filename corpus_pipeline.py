"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed to Parquet and read back by the
next stage, so an executor failure never recomputes an earlier stage. All stages but the last preserve the input
columns, whatever their names. Each handles nulls in any column, duplicate rows and empty input as documented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import (
    cli,
    jaccard,
    language,
    mixing,
    packing,
    queries,
    templates,
    tokens,
)
from furlong.llm.texts import WORD_CHARACTER
from furlong.operators.skew import temp_column_name
from furlong.session import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not clearly match a labelled language in the corpus, and fill in missing labels.

    Null texts and texts without letters are dropped. If no document is labelled, all other rows are kept.
    """
    return language.filter_identified_languages(docs, language.fit_language_model(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, except in the first document containing it.

    Duplicate rows, exact duplicates and near-duplicates count once and are treated alike, so lines that recur only
    through duplication are left for the next stage. A document is dropped only if this stage removes all its words.
    """
    dropped_count_col = temp_column_name()
    cleaned_df = templates.drop_boilerplate_lines(
        docs, spare_copies=True, counter=dropped_count_col
    )
    return cleaned_df.filter(
        (F.col(dropped_count_col) == 0) | F.col("text").rlike(WORD_CHARACTER)
    ).drop(dropped_count_col)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id from each connected group.

    Documents match at a Jaccard threshold of 0.8 on five-word shingles. Texts without words never match and are kept.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, so that each source (including null) approaches its target share of words.

    Texts without words are excluded.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_BUDGET, queries.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return chunks of token ids with their sequence and offset.

    A null or empty text yields only the end-of-document token.
    """
    tokenizer_path = tokens.resolve_tokenizer_path(queries.VOCABULARY_FILE)
    chunks_df = tokens.tokenize_into_chunks(
        docs, tokenizer_path, queries.END_OF_DOCUMENT_TOKEN_ID, queries.SEQUENCE_TOKENS
    )
    return packing.pack_pieces(chunks_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and concatenate the packed chunks into one row of token ids per sequence."""
    return packing.assemble_sequences(run(spark, sf_dir))


if __name__ == "__main__":
    cli.main(jobs={"pieces": run, "sequences": training_sequences})
