"""Predefined queries that run the corpus operators over a directory of Parquet tables.

Each query takes a Spark session and the data directory, and returns one row per input item. Large outputs, such as
token ids, are summarized as counts and digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from tallyshelf.llm.bpe import encode_documents
from tallyshelf.llm.chat_format import digest_conversations, format_conversations
from tallyshelf.llm.embedding_dedup import find_embedding_duplicates
from tallyshelf.llm.html_text import extract_main_text
from tallyshelf.llm.id_format import IdFormat
from tallyshelf.llm.jaccard_join import JaccardJoin
from tallyshelf.llm.packing import pack_documents
from tallyshelf.llm.quality import evaluate_quality, learn_quality_rules
from tallyshelf.llm.secret_scan import BASE_RULES, REPORT_RULES, BlobLedger
from tallyshelf.llm.token_files import read_documents, write_token_files
from tallyshelf.llm.url_filter import SPAM_PATTERNS, classify_urls, create_rules_df
from tallyshelf.llm.vocabulary import BYTE_BPE, WORD_BPE, Vocabulary
from tallyshelf.sources.scratch import new_scratch_path

END_ID = 2
SEQUENCE_LENGTH = 4096
SITE_RULES = (
    ("site", "org/", "allow"),
    ("site", "example.org/es/", "block"),
    ("site", "example.org/en/1", "block"),
    ("site", "com/fr/", "allow"),
    ("site", "com/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _n_tokens() -> Column:
    return expr("length(ids) DIV 4").alias("n_tokens")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules, and spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned = BlobLedger(spark, ledger_dir, REPORT_RULES).scan(
        read_table(spark, data_dir, "documents")
    )
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format chat turns into conversations, then parse each one back and return its digest."""
    return digest_conversations(format_conversations(turns))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of at least 0.9 over three-word shingles."""
    join = JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return join.components().drop("n_rows")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and the rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the site rules, falling back to the spam patterns if none matches."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        create_rules_df(spark, SITE_RULES + SPAM_PATTERNS),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and the decoded text."""
    vocabulary = Vocabulary.named(BYTE_BPE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, vocabulary, id_format=IdFormat.BYTES, round_trip=True
    ).select(
        "doc_id",
        _n_tokens(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to Arrow token files, then read them back and return each document's offset and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.named(BYTE_BPE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        vocabulary,
        END_ID,
        SEQUENCE_LENGTH,
    )
    stored_docs = read_documents(spark, token_dir, IdFormat.BYTES)
    return stored_docs.select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into cost-balanced sequences, returning each piece's source, placement, id bytes and checksum."""
    vocabulary = Vocabulary.named(WORD_BPE, tokenizer_dir)
    pieces = pack_documents(
        docs, vocabulary, END_ID, SEQUENCE_LENGTH, id_format=IdFormat.BYTES
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into cost-balanced sequences and return one row per piece, without the token ids."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")
