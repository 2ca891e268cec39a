"""End-to-end corpus jobs. Each takes a SparkSession and a directory of corpus tables and returns a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import quality
from panelcast.llm.corpus import is_held_out, read_corpus_table
from panelcast.llm.embedding_dedup import StableHash, near_duplicate_vectors
from panelcast.llm.encoding import tokenizer_path
from panelcast.llm.fingerprints import CHARACTERS_PER_EDIT, edited_copy_groups
from panelcast.llm.language import with_language
from panelcast.llm.licenses import with_license_spans
from panelcast.llm.minhash import MinHash, near_duplicate_groups
from panelcast.llm.recipes import (
    TRAINING_TOKENIZER,
    train_language_identifier,
    mix_documents,
    pack_documents,
    fit_quality_ranking,
)
from panelcast.llm.token_counts import with_token_counts
from panelcast.llm.token_files import read_token_documents, write_token_files
from panelcast.sources.folders import resolve_output_folder, new_edition, read_json


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize the base phrase matches.
    ``labels`` also includes matched notices, and ``score`` is the highest coverage of any template.
    """
    scanned_df = with_license_spans(read_corpus_table(spark, data_dir, "documents"))
    spans = F.col("license_spans")
    phrase_spans = F.filter(spans, lambda span: span["is_phrase"])
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(phrase_spans).cast("bigint").alias("n_base"),
        F.array_min(phrase_spans["start_word"]).alias("first_word"),
        F.array_max(phrase_spans["start_word"]).alias("last_word"),
        _join_distinct_labels(phrase_spans["label"]).alias("base_labels"),
        _join_distinct_labels(spans["label"]).alias("labels"),
        F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)).alias("score"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and flag one to keep per group."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), StableHash(threshold)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_language(docs, train_language_identifier(docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each chunk's position and optional token ids."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir, with_ids
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = with_token_counts(docs, tokenizer_path(tokenizer, tokenizer_dir))
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    temperature: float = 2.0,
    epochs: float = 1.0,
    weights_file: str | None = None,
) -> DataFrame:
    """Resample and shuffle documents so that each source contributes its target share of characters.

    ``weights_file`` holds a JSON object mapping sources to weights. If it is omitted, ``temperature`` is used
    to upweight small sources relative to their size.
    """
    weights = read_json(spark, weights_file) if weights_file else None
    return mix_documents(
        read_corpus_table(spark, data_dir, "documents"), weights, temperature, epochs
    )


def quality_scores(
    spark: SparkSession, data_dir: str, reject_share: float | None = None
) -> DataFrame:
    """Score each document's quality with a ranker trained without the labels of the held-out third.

    The bottom ``reject_share`` of the corpus scores below 0.5. It defaults to the fraction that best fits the labels.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    _, raw_scores_df, threshold = fit_quality_ranking(docs, labels, reject_share)
    score = quality.quality_score(F.col("merit"), threshold)
    return raw_scores_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and return each document's offset and checksum.

    Each call writes a new version in the output directory, so a training job can keep reading an earlier one.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "tokens")
    ) as version_dir:
        write_token_files(
            docs, version_dir, tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir), end_id
        )
    return read_token_documents(spark, version_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def minhash_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents using MinHash over word shingles, and flag one to keep per group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        MinHash(shingle_words, threshold),
    )


def edited_copies(
    spark: SparkSession, data_dir: str, characters_per_edit: int = CHARACTERS_PER_EDIT
) -> DataFrame:
    """Group documents within one edit per ``characters_per_edit`` characters, and flag one to keep per group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups_df = edited_copy_groups(docs, characters_per_edit=characters_per_edit)
    return groups_df.withColumn("fingerprint", F.lower(F.hex("fingerprint")))


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
