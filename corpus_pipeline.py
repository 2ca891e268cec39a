"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. Every stage except the last preserves its input columns, including extra
ones. All stages accept an empty table, and texts are never truncated.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_corpus_table
from panelcast.llm.language import filter_by_language
from panelcast.llm.minhash import drop_near_duplicates
from panelcast.llm.packing import assemble_sequences
from panelcast.llm.quality import merit
from panelcast.llm.recipes import (
    train_language_identifier,
    mix_documents,
    pack_documents,
    fit_quality_ranking,
)
from panelcast.session import start_session
from panelcast.sources.folders import ScratchFolder, new_edition
from panelcast.sources.sinks import write_table

log = logging.getLogger("panelcast.corpus_pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below the cutoff by a ranker trained on ``labels``. Keep all if there are no labels.

    One scan computes the cutoff and a second applies it, so no text is persisted or shuffled in between. Null text
    is scored as empty text, and duplicate rows are kept or dropped together.
    """
    ranker, _, cutoff = fit_quality_ranking(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(merit(ranker) >= cutoff.merit)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not predominantly in one of the corpus languages.

    Detection uses only the text, so a null ``lang`` does not cause a row to be dropped.
    """
    return filter_by_language(docs, train_language_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest id per near-duplicate cluster (80% five-word shingle similarity).

    Rows with a null id or no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents so each source's share is proportional to the square root of its size.

    Null is treated as a separate source. Copies keep their ``doc_id``.
    """
    nested_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mix_documents(nested_df).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including copies, into sequences of 4,096 token ids. Null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_dedup", deduplicate),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Each stage's output is written to the shared directory, read back, and deleted once the next stage completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchFolder(spark)
        docs = write_table(stage(spark, docs, sf_dir), scratch.table_path)
        log.info("Stage %s left %d rows", name, docs.count())
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline and write a new version of the ``sequences`` table, with one row per training sequence."""
    with new_edition(spark, output_dir) as version_dir:
        return write_table(
            assemble_sequences(run(spark, sf_dir)), f"{version_dir}/sequences"
        )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets a new edition of the sequences"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    write_sequences(
        start_session("panelcast corpus_pipeline"), args.data_dir, args.output_dir
    )


if __name__ == "__main__":
    main()
