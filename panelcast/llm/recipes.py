"""Operators configured with production settings, shared by the standalone jobs and the corpus pipeline."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import quality
from panelcast.llm.corpus import is_held_out
from panelcast.llm.encoding import tokenizer_path
from panelcast.llm.language import LanguageModel, fit_language_model
from panelcast.llm.mixing import mix_sources, repetition_rates
from panelcast.llm.packing import tokenize_and_split, pack_pieces
from panelcast.sources.sinks import materialize

log = logging.getLogger(__name__)

TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
PACKING_END_ID = 1


class Ranking(NamedTuple):
    """A fitted ranker, a materialized table of ``merit`` scores by ``doc_id``, and the quality threshold."""

    ranker: quality.Ranker | None
    merits: DataFrame
    cut: quality.QualityThreshold


def fit_quality_ranking(
    docs: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> Ranking:
    """Fit the ranker, and ``reject_fraction`` if not provided, on the labels outside the held-out third."""
    labels = labels.filter(~is_held_out())
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    scores_df = materialize(docs.select("doc_id", quality.merit(ranker).alias("merit")))
    if reject_fraction is None:
        reject_fraction = quality.fit_rejection_quantile(scores_df, labels)
    threshold = quality.threshold_at_quantile(scores_df, reject_fraction)
    log.info(
        "The quality cut rejects %.1f%% of the documents", 100 * threshold.quantile
    )
    return Ranking(ranker, scores_df, threshold)


def train_language_identifier(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the documents outside the held-out third."""
    return fit_language_model(docs.filter(~is_held_out()))


def mix_documents(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Mix sources by character count. Any stored ``n_chars`` is ignored because it may be null or stale."""
    return mix_sources(docs, repetition_rates(docs, weights, temperature, epochs))


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Return packed chunks with their checksum, sequence and offset. ``ids`` is shuffled only if ``with_ids``."""
    chunks = tokenize_and_split(
        docs,
        tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        PACKING_END_ID,
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids"))
    packed = pack_pieces(
        chunks if with_ids else chunks.drop("ids"),
        SEQUENCE_TOKENS,
        expected_pieces=docs.count(),
    )
    return packed.select(*packed.drop("ids").columns, "ids") if with_ids else packed
