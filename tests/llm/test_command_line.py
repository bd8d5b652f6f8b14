"""Tests for the corpus CLI, including optional persistence of the archive and ledger."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casetrends.llm.__main__ import JOBS, main
from casetrends.llm.secret_scan import DEFAULT_RULES, SecretLedger


def _run_cli(data_dir: Path, table_name: str, columns: dict, *args: str) -> pa.Table:
    data_dir.mkdir()
    pq.write_table(pa.table(columns), data_dir / f"{table_name}.parquet")
    main([*args, "--data", str(data_dir), "--output", f"{data_dir}/result"])
    result = pq.read_table(data_dir / "result")
    return result.sort_by(result.column_names[0])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_rescan_adds_only_new_text_to_ledger(spark, tmp_path):
    # These are dummy passwords for testing.
    texts = ["password=madeup1", "nothing here", "my passwd: madeup2"]
    for n_docs in (2, 3):
        docs = {"doc_id": list(range(n_docs)), "text": texts[:n_docs]}
        command = "secret_findings", "--ledger", f"{tmp_path}/ledger"
        result = _run_cli(tmp_path / str(n_docs), "documents", docs, *command)
    assert result["spans"].to_pylist() == ["assign:0:16", "", "assign:3:18"]
    assert SecretLedger(spark, f"{tmp_path}/ledger").entries().count() == 3 * len(
        DEFAULT_RULES
    )


def test_archive_is_persisted_at_requested_path(spark, tmp_path):
    pages = {
        "page_id": [1, 2],
        "url": ["http://a.test/", "http://b.test/"],
        "html": ["<p>"] * 2,
    }
    command = "warc_round_trip", "--archive", f"{tmp_path}/archive"
    result = _run_cli(tmp_path / "data", "pages", pages, *command)
    assert result["record_type"].to_pylist() == ["revisit", "response"]
    assert list((tmp_path / "archive").rglob("*.warc.gz"))
