"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, updating ``n_chars`` when the text changes. Null text fails
the quality rules; later stages treat it as empty. Null and duplicate IDs are allowed, and empty
input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from casetrends.llm.frames import store
from casetrends.llm.line_dedup import remove_repeated_lines
from casetrends.llm.minhash import drop_near_duplicates
from casetrends.llm.packing import chunk_documents, pack_chunks
from casetrends.llm.quality_rules import filter_by_quality
from casetrends.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_corpus_table,
    tokenizer_file,
)
from casetrends.llm.secret_scan import SecretLedger, redact
from casetrends.session import build_session
from casetrends.workspace import scratch_folder

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 * 2**20


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too symbol-heavy."""
    _limit_arrow_batch_size(spark)
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left blank as a result."""
    _limit_arrow_batch_size(spark)
    deduped_df = remove_repeated_lines(_nest_row(docs))
    is_blank_after_dedup = (col("n_removed_lines") > 0) & ~col("text").rlike(r"\S")
    return _unnest_row(deduped_df.filter(~is_blank_after_dedup), col("text"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 80%)."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    scanned_df = SecretLedger(spark, scratch_folder(spark, "secret-ledger")).scan(
        _nest_row(docs)
    )
    return _unnest_row(scanned_df, redact(col("text"), col("findings")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with ``ids``, checksum and position."""
    _limit_arrow_batch_size(spark)
    chunks_df = chunk_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(chunks_df).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("minhash_dedup", dedup_documents),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data folder, and write the packed pieces as a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which Spark does not account for.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, MAX_BATCH_BYTES)


def _nest_row(docs: DataFrame) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unnest_row(rows: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing ``text`` and updating ``n_chars`` if present."""
    row = col("row").withField("text", col("text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        is_unchanged = col("text").eqNullSafe(col("row.text"))
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return rows.withColumn("text", text).select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
