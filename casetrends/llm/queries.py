"""Queries that run the corpus operators on the tables in a data directory with standard settings.

Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from casetrends.llm import (
    minhash,
    packing,
    quality_classifier,
    quality_rules,
    unigram,
    warc,
)
from casetrends.llm.embedding_dedup import near_duplicate_vectors
from casetrends.llm.line_dedup import remove_repeated_lines
from casetrends.llm.secret_scan import BASE_RULES, SecretLedger
from casetrends.llm.url_filter import UrlRule, is_junk_page, classify_urls
from casetrends.sources.tables import table_path
from casetrends.workspace import scratch_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
QUALITY_SCORE_THRESHOLD = 0.3
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = unigram.encode(
        docs, unigram.load_model(tokenizer_file(SENTENCEPIECE_MODEL))
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "round_trip", "ids"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report their positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return quality_rules.assess_quality(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on an 80% split of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = quality_classifier.score(
        docs, quality_classifier.train(docs, train_labels)
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read them back via the URL index and return record metadata.

    If ``archive_dir`` is not set, the archive is written to a scratch directory.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_path = archive_dir or scratch_folder(spark, "archive")
    warc.write_archive(pages, archive_path)
    records = warc.read_captures(warc.find_captures(pages, archive_path), archive_path)
    payload_bytes = length("payload").cast("bigint").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the junk rate of its URL template."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, is_junk_page(col("html")), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using MinHash over four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash.near_duplicates(docs, minhash.MinHashConfig(shingle_words=4))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets; return counts and a digest for the base rules, plus all spans.

    Runs that share a ``ledger_dir`` scan incrementally. If it is not set, the ledger starts empty.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = SecretLedger(
        spark, ledger_dir or scratch_folder(spark, "secret-ledger")
    ).scan(docs)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
