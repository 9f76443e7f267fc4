"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    size,
    sort_array,
)

from matwarden.llm.embedding_dedup import link_embeddings
from matwarden.llm.exact_dedup import find_exact_duplicates
from matwarden.llm.jaccard_join import jaccard_join
from matwarden.llm.language_id import (
    extract_document_signals,
    identify_languages,
    extract_page_signals,
)
from matwarden.llm.language_model import LanguageModel
from matwarden.llm.license_scan import scan_licenses
from matwarden.llm.line_dedup import dedup_lines
from matwarden.llm.mixing import mix_sources, compute_sampling_rates
from matwarden.llm.packing import pack_pieces
from matwarden.llm.pieces import split_into_pieces
from matwarden.llm.token_counts import count_tokens
from matwarden.llm.url_filter import judge_urls
from matwarden.llm.vocabulary import TokenizerFile
from matwarden.operators.keyed import union_rows
from matwarden.sources.files import escape_glob

TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
URL_RULES = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
    AS rules (host, path, verdict)
"""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(str(folder))}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near-duplicate lines from ``documents``, keeping the first occurrence."""
    deduped = dedup_lines(read_corpus_table(spark, folder, "documents"))
    return deduped.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a shuffled epoch of ``documents``, weighting sources by the square root of size."""
    docs = read_corpus_table(spark, folder, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the rows of ``embeddings`` linked by a cosine similarity of at least 0.9."""
    return link_embeddings(read_corpus_table(spark, folder, "embeddings"))


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the tokens of each row of ``documents``, and flag those over `TOKEN_LIMIT`."""
    docs = read_corpus_table(spark, folder, "documents")
    counts = count_tokens(docs, TokenizerFile.read(spark, tokenizer))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each URL in ``pages`` according to `URL_RULES`."""
    return judge_urls(read_corpus_table(spark, folder, "pages"), spark.sql(URL_RULES))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each row of ``pages`` and of ``documents``.

    Each row has either a ``page_id`` or a ``doc_id``. The text model is trained on the documents.
    """
    docs, pages = (
        read_corpus_table(spark, folder, name) for name in ("documents", "pages")
    )
    signals = union_rows(extract_document_signals(docs), extract_page_signals(pages))
    return identify_languages(signals, LanguageModel.fit(docs))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the near-duplicate cluster and match count for each row of ``documents``."""
    return jaccard_join(read_corpus_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each row of ``documents`` to the canonical row among its exact duplicates."""
    return find_exact_duplicates(read_corpus_table(spark, folder, "documents"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the license mentions and notices in each row of ``documents``.

    ``score`` is the highest containment among the document's notices, or 0 if it has none.
    """
    return scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _join_distinct_labels(col("mentions.label")).alias("base_labels"),
        _join_distinct_labels(concat("mentions.label", "notices.label")).alias(
            "labels"
        ),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack ``documents`` into training sequences, with a checksum of each piece's token ids."""
    docs = read_corpus_table(spark, folder, "documents")
    tokenizer_file = TokenizerFile.read(spark, tokenizer)
    pieces = split_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
