"""Predefined queries that run the corpus operators over full tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import (
    jaccard,
    language,
    licences,
    mixing,
    packing,
    quality,
    search,
    templates,
    tokens,
    toxicity,
    urls,
)
from furlong.operators.skew import ensure_min_parallelism
from furlong.session import pin

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_TOKEN_ID = 2
SEQUENCE_TOKENS = 1_024

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return _read_table(spark, data_dir, "documents", "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to character models trained on the rules."""
    verdicts = urls.filter_urls(
        _read_table(spark, data_dir, "pages", "page_id"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "acceptance"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 1,024-token sequences and return each piece with a checksum of its token ids."""
    tokenizer_path = tokens.resolve_tokenizer_path(VOCABULARY_FILE)
    pieces = tokens.tokenize_into_chunks(
        read_documents(spark, data_dir),
        tokenizer_path,
        END_OF_DOCUMENT_TOKEN_ID,
        SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from every document except the first one that contains their template.

    A short template is boilerplate if it occurs in at least five documents, a long one in at least two.
    """
    return templates.drop_boilerplate_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_dropped"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled from each document for a mix of 150% of the corpus, capped at two epochs."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained on the labels outside the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_is_held_out())
    model = toxicity.fit_toxicity(toxicity.sample_per_class(docs, labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using the base rules and outlier detection within its language and source."""
    stats_df = pin(
        quality.with_text_statistics(read_documents(spark, data_dir)).drop("text")
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judge_quality(stats_df).select(
        "doc_id", *stat_cols, "base_failed", "kept", "distance"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, with vectors quantised to steps of 1/64."""
    embeddings = _read_table(spark, data_dir, "embeddings", "vec_id")
    vectors = embeddings.select(
        "vec_id", search.quantise_vector("embedding", 64).alias("vector")
    )
    return search.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components at a Jaccard threshold of 0.9 on three-word shingles."""
    components = jaccard.jaccard_components(
        read_documents(spark, data_dir), width=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the labelled texts outside the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "bits_per_byte"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document and return them with their class and the matching sentences."""
    scanned = licences.scan_licences(read_documents(spark, data_dir))
    return scanned.select("doc_id", "licences", "licence_class", "licence_sentences")


def _read_table(spark: SparkSession, data_dir: str, table: str, key: str) -> DataFrame:
    return ensure_min_parallelism(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), key
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
