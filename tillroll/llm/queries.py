"""Text operators configured with production settings, exposed as functions of (spark, data_dir).

The data directory contains `documents.parquet` (doc_id, text, lang, source), `benchmark.parquet` (item_id, text) and
`pages.parquet` (page_id, url, html). Tokenizer files are loaded from the directory set in TOKENIZER_DIR.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.documents import document_key
from tillroll.llm.expressions import is_held_out
from tillroll.llm.language_id import identify_language, train_language_profiles
from tillroll.llm.language_model import score_documents, train_language_model
from tillroll.llm.mixing import plan_mix, round_robin_weights
from tillroll.llm.pii.candidates import STRICT_PATTERNS
from tillroll.llm.pii.model import default_detector
from tillroll.llm.pii.redaction import find_pii
from tillroll.llm.quality import assess_quality
from tillroll.llm.segmentations import Vocabulary
from tillroll.llm.simhash import group_near_duplicates
from tillroll.llm.token_counts import TokenCounter, count_tokens
from tillroll.llm.unigrams import score_unigrams
from tillroll.llm.url_filter import classify_urls
from tillroll.llm.url_rules import parse_rules
from tillroll.llm.warc.files import read_warc
from tillroll.llm.warc.redirects import extract_http_redirects
from tillroll.sources.scratch import make_scratch_path

CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the strict matches, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strict_spans = F.filter("spans", lambda span: span["strict"])
    return find_pii(
        read_table(spark, data_dir, "documents"), default_detector(spark)
    ).select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in STRICT_PATTERNS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. Pass `cache` to reuse counts."""
    counter = TokenCounter(tokenizer or _tokenizer_path("byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, counter, cache or make_scratch_path(spark, "token-cache")
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cache_hit")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model and a unigram baseline trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=10)
    train_docs = docs.filter(~held_out)
    keyed_docs = docs.select(document_key().alias("doc_id"), "text")
    baseline = score_unigrams(keyed_docs, train_docs).withColumnRenamed(
        "score", "base_score"
    )
    scores = (
        score_documents(keyed_docs, train_language_model(train_docs))
        .groupBy("doc_id")
        .agg(F.min("score").alias("score"))
    )
    scored = baseline.join(scores, "doc_id").withColumn("doc_id", col("doc_id.doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    quality = assess_quality(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    n_removed_lines = size("line_failures").cast("long").alias("n_removed_lines")
    return quality.select(
        "doc_id", *count_columns, "base_failed", "kept", n_removed_lines, "lost_share"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, crawl: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by its longest matching rule, falling back to its aliases' rules.

    Pass `crawl`, a directory of WARC files, to follow its HTTP redirects in addition to the links in the pages.
    """
    redirects = extract_http_redirects(read_warc(spark, crawl)) if crawl else None
    verdicts = classify_urls(
        read_table(spark, data_dir, "pages"), parse_rules(spark, URL_RULES), redirects
    )
    return verdicts.drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute words sampled per document for a mix 1.5 times the corpus size, cycling source weights 3, 1, 2."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Predict each document's language using profiles trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=5)
    subword_vocab = Vocabulary.from_ranks(
        vocabulary or _tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    predictions = identify_language(
        docs, train_language_profiles(docs.filter(~held_out), subword_vocab)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
