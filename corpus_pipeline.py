"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the ``documents`` schema.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from matwarden.llm.exact_dedup import drop_exact_duplicates
from matwarden.llm.jaccard_join import drop_near_duplicates
from matwarden.llm.language_id import filter_by_language
from matwarden.llm.language_model import LanguageModel
from matwarden.llm.mixing import mix_sources, compute_sampling_rates
from matwarden.llm.packing import pack_pieces
from matwarden.llm.pieces import split_into_pieces
from matwarden.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, read_corpus_table
from matwarden.llm.vocabulary import TokenizerFile
from matwarden.session import build_session
from matwarden.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus languages.

    The model is trained on rows labelled with ``lang``. Null and empty texts are dropped; nulls in
    other columns do not cause a row to be dropped. Duplicate rows are kept or dropped together. If
    no text has a ``lang`` label, there is no training data and all rows are kept.
    """
    model = LanguageModel.fit(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the lowest ``doc_id``.

    Null and empty texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by word 5-gram Jaccard similarity >= 0.8.

    Null and empty texts form one cluster, as do identical rows. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its size.

    An upsampled document appears as multiple identical rows. A null source is treated as its own
    source, and null or empty texts have zero weight.
    """
    return mix_sources(docs, compute_sampling_rates(docs), numbered=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, then assign each chunk a position in a training sequence.

    Duplicate rows are packed separately, and a null or empty text yields only the end-of-document
    token. Input columns other than ``doc_id`` and ``text`` are ignored.
    """
    chunks = split_into_pieces(
        docs, TokenizerFile.read(spark), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read by the
    next stage. Empty input produces empty output at every stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
