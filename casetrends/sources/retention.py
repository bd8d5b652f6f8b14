"""Find the output folders that a retention policy may delete."""

import json

from pyspark.sql import SparkSession

from casetrends.sources import layered, versioned
from casetrends.sources.commits import CommitLog
from casetrends.sources.folders import Folder


def find_superseded_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """List unreferenced commit folders in ``output_dir`` or in the tables directly under it.

    They hold superseded runs, compacted layers, rewritten partitions or aborted writes. A reader
    that started before the latest commit may still be using them. This function deletes nothing.
    """
    root_log = CommitLog(spark, output_dir)
    if root_log.count():
        return _superseded_commit_folders(root_log)
    table_names = Folder(spark, root_log.path).names("*")
    return [
        path
        for name in table_names
        for path in _superseded_commit_folders(
            CommitLog(spark, f"{root_log.path}/{name}")
        )
    ]


def _superseded_commit_folders(log: CommitLog) -> list[str]:
    # List folders before resolving references, so a concurrent commit is never reported as unused.
    candidates = log.ended()
    return (
        sorted(set(candidates) - _referenced_commit_folders(log)) if candidates else []
    )


def _referenced_commit_folders(log: CommitLog) -> set[str]:
    latest_commit = log.latest()
    folder = Folder(log.spark, latest_commit)
    if folder.names(layered.INDEX_FILE):
        commit_names = json.loads(folder.read_text(layered.INDEX_FILE))["layers"]
    elif folder.names(versioned.INDEX_FILE):
        commit_names = json.loads(folder.read_text(versioned.INDEX_FILE)).values()
    else:
        return set(log.unreplaced())
    return {latest_commit, *(f"{log.path}/{name}" for name in commit_names)}
