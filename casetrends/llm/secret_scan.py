"""Secret detection and redaction, with a ledger so each text is scanned only once per rule.

Each document version is a blob, identified by the SHA-256 of its text. The ledger has one row per
scanned (blob, rule version) pair and stores match offsets, never the secrets themselves.
Uses only native DataFrame operations; no Python runs on the executors.
"""

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    inline,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from casetrends.llm.frames import unique_column_name, store
from casetrends.sources.commits import CommitLog
from casetrends.workspace import broadcast_if_small, fits_broadcast

PLACEHOLDER = "[REDACTED]"
_LEDGER_SCHEMA = (
    "blob_id binary, rule_version string, "
    "spans array<struct<start: bigint, end: bigint, start_byte: bigint, end_byte: bigint>>"
)


class SecretRule(NamedTuple):
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match counts as a secret if its capture
    ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so any change produces a new version."""
        return hashlib.sha256(json.dumps(self).encode()).hexdigest()[:16]


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of PEM keys, JWTs, service tokens and URL credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,40}-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"(?=[gx])(gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[\w-]{10,})"
    ),
    SecretRule("url_login", r"(?<=://)[^\s:/?#@]++:[^\s/?#@]++(?=@)"),
)


class SecretLedger:
    """A directory-backed ledger of scan results. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        self._log = CommitLog(spark, path)
        self._rules = tuple(dict.fromkeys(rules))
        self._versions = [rule.version for rule in self._rules]

    def entries(self) -> DataFrame:
        """Return one row per scanned ``blob_id`` and ``rule_version``, with the ``spans`` found."""
        return self._log.read_all(_LEDGER_SCHEMA)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Incrementally scan ``text`` for secrets and add a ``findings`` column.

        Each finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the same
        offsets in UTF-8 bytes. Findings are sorted by start, then by rule. Null text is treated as
        empty. Texts are deduplicated and scanned in full. Other columns, such as paths and commit
        ids, are preserved; an existing ``findings`` column is overwritten.
        """
        with self._log.write() as output_dir:
            _scan_blobs(self._unseen(docs), self._rules).write.parquet(output_dir)

        findings_df = broadcast_if_small(store(self._findings(), "secret-findings"))
        join_key = unique_column_name(docs, "blob")
        keyed_df = docs.drop("findings").withColumn(join_key, _blob_id())
        joined = keyed_df.join(
            findings_df, keyed_df[join_key] == findings_df["blob_id"], "left"
        )
        findings = coalesce("findings", array())
        return (
            joined.drop(findings_df["blob_id"])
            .drop(join_key)
            .withColumn("findings", findings)
        )

    def _unseen(self, docs: DataFrame) -> DataFrame:
        """Return distinct texts with pending rules; ``done`` lists the rule versions applied."""
        current = self.entries().filter(col("rule_version").isin(self._versions))
        scanned = current.groupBy("blob_id").agg(
            collect_set("rule_version").alias("done")
        )

        def filter_pending(df: DataFrame) -> DataFrame:
            joined = df.dropDuplicates(["blob_id"]).join(scanned, "blob_id", "left")
            joined = joined.withColumn("done", coalesce("done", array()))
            return joined.filter(size("done") < len(self._versions))

        blobs = docs.select(_blob_id().alias("blob_id"), col("text").cast("string"))
        if self._log.count():
            # If few blobs are pending, filter with a broadcast semi join before shuffling any text.
            new_ids = store(
                filter_pending(blobs.select("blob_id")).select("blob_id"), "new-blobs"
            )
            if fits_broadcast(new_ids):
                blobs = blobs.join(broadcast(new_ids), "blob_id", "left_semi")
        return filter_pending(blobs)

    def _findings(self) -> DataFrame:
        rule_index = array_position(lit(self._versions), col("rule_version")).cast(
            "int"
        )
        spans = self.entries().select(
            "blob_id", rule_index.alias("rule"), inline("spans")
        )
        kind = element_at(lit([rule.kind for rule in self._rules]), col("rule")).alias(
            "kind"
        )
        finding = struct("start", "rule", "end", kind, "start_byte", "end_byte")
        sorted_spans = sort_array(collect_list(finding))
        findings = transform(sorted_spans, lambda span: span.dropFields("rule")).alias(
            "findings"
        )
        return spans.filter("rule > 0").groupBy("blob_id").agg(findings)


def redact(text: Column, findings: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each span of ``text`` covered by ``findings`` with ``placeholder``."""
    # With starts and ends sorted separately, a gap occurs where a start exceeds the previous end.
    gap_starts = array_prepend(sort_array(findings.end_byte), 0)
    n_bytes = octet_length(text).cast("bigint")
    gap_ends = array_append(sort_array(findings.start_byte), n_bytes)
    gaps = zip_with(
        gap_starts, gap_ends, lambda start, end: array(start + 1, end - start)
    )
    gaps = F.filter(
        gaps, lambda gap, index: (gap[1] > 0) | index.isin(0, size(findings))
    )

    # Cast to binary once and slice by byte offset to avoid rescanning the text for every gap.
    def extract_gaps(data: Column) -> Column:
        return transform(
            gaps, lambda gap: substring(data, gap[0], gap[1]).cast("string")
        )

    parts = transform(array(text.cast("binary")), extract_gaps)[0]
    return when(size(findings) > 0, array_join(parts, placeholder)).otherwise(text)


def _blob_id() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return new ledger rows. Match end offsets are cumulative sums of gap and match lengths."""

    def apply_rule(rule: SecretRule) -> Column:
        pair = struct(
            lit(rule.version).alias("rule_version"),
            _find_matches(rule).alias("matches"),
        )
        return when(~array_contains("done", rule.version), pair)

    keys = ["blob_id", "rule_version"]
    window = (
        Window.partitionBy(*keys)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = expr(
        "struct(end - match.chars AS start, end, end_byte - match.bytes AS start_byte, end_byte)"
    )
    return (
        blobs.select("blob_id", inline(array(*map(apply_rule, rules))))
        .filter(col("rule_version").isNotNull())
        .select(*keys, posexplode_outer("matches").alias("number", "match"))
        .withColumn("end", F.sum(expr("match.gap_chars + match.chars")).over(window))
        .withColumn(
            "end_byte", F.sum(expr("match.gap_bytes + match.bytes")).over(window)
        )
        .groupBy(*keys)
        .agg(collect_list(when(col("match.is_secret"), span)).alias("spans"))
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return the length of each match and its preceding gap, or null if nothing matches."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def measure_match(part: Column) -> Column:
        return struct(
            length(part.gap).alias("gap_chars"),
            octet_length(part.gap).alias("gap_bytes"),
            length(part.whole).alias("chars"),
            octet_length(part.whole).alias("bytes"),
            (length(part.value) >= rule.min_length).alias("is_secret"),
        )

    return when(regexp_like("text", pattern), transform(parts, measure_match))
