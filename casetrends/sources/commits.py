"""Atomic output commits, so that readers never see a partial write.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job leaves
neither, and a mistyped output path destroys existing data. Jobs in this library instead write each
run to a new directory and then create a commit marker. They never delete data or rename committed
output.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from casetrends.sources.folders import Folder
from casetrends.sources.tables import read_paths

_COMMIT_PREFIX = "commit="
_GROUP_PREFIX = "group="
_OVERWRITE_MARKER = "replaces the earlier commits"
MARKERS_PER_FOLDER = 1000


class CommitLog:
    """Single-writer commit log for an output directory.

    Each write goes to a numbered subdirectory and is committed once ``_commits`` contains a marker
    file of the same name. A failed write leaves only an orphaned subdirectory that readers ignore.
    Each additional thousand markers get their own subdirectory, so finding the latest stays cheap.
    With ``replacing``, each marker records that its commit supersedes all earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str, replacing: bool = False) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._marker_text = _OVERWRITE_MARKER if replacing else ""

    def folders(self) -> list[str]:
        """Return the committed directories, oldest first."""
        return [f"{self.path}/{name}" for name in sorted(self._newest_first())]

    def latest(self) -> str | None:
        """Return the directory of the latest commit, or None if there are no commits."""
        name = next(self._newest_first(), None)
        return f"{self.path}/{name}" if name else None

    def count(self) -> int:
        """Return the total number of commits, even if old markers have since been removed."""
        name = next(self._newest_first(), None)
        return _parse_commit_number(name) if name else 0

    def ended(self) -> list[str]:
        """Return committed and abandoned directories, excluding writes that may be in progress."""
        names = Folder(self.spark, self.path).names(f"{_COMMIT_PREFIX}*")
        commit_count = self.count()
        return [
            f"{self.path}/{name}"
            for name in names
            if _parse_commit_number(name) <= commit_count
        ]

    def unreplaced(self) -> list[str]:
        """Return the committed directories from the latest overwrite onward, newest first."""
        commit_dirs = []
        for name in self._newest_first():
            commit_dirs.append(f"{self.path}/{name}")
            if self._markers(_group(name)).read_text(name) == _OVERWRITE_MARKER:
                break
        return commit_dirs

    def read_all(self, schema: str) -> DataFrame:
        """Read the Parquet files of all commits as one DataFrame, for append-only output."""
        return read_paths(self.spark, self.folders(), schema, basePath=self.path)

    @contextmanager
    def write(self) -> Iterator[str]:
        """Yield a new directory path and commit it if the ``with`` block exits without error."""
        commit_number = self.count() + 1
        name = f"{_COMMIT_PREFIX}{commit_number:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        if self.count() >= commit_number:
            raise FileExistsError(
                f"Another writer has changed {self.path} in the meantime"
            )
        self._markers(_group(name)).create_text(name, self._marker_text)

    def _markers(self, group: str) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits/{group}")

    def _newest_first(self, group: str = "") -> Iterator[str]:
        for name in reversed(self._markers(group).names("*=*")):
            yield from (
                self._newest_first(name) if name.startswith(_GROUP_PREFIX) else [name]
            )


def replace_output(spark: SparkSession, output_dir: str) -> AbstractContextManager[str]:
    """Return a context manager whose new directory becomes :func:`current_output` on success."""
    return CommitLog(spark, output_dir, replacing=True).write()


def current_output(spark: SparkSession, output_dir: str) -> str:
    """Return the latest committed directory in ``output_dir``, which supersedes earlier runs."""
    commit_dir = CommitLog(spark, output_dir).latest()
    if commit_dir is None:
        raise FileNotFoundError(f"No run into {output_dir} has completed")
    return commit_dir


def _parse_commit_number(name: str) -> int:
    return int(name.removeprefix(_COMMIT_PREFIX).partition("-")[0])


def _group(name: str) -> str:
    group_number = _parse_commit_number(name) // MARKERS_PER_FOLDER
    return f"{_GROUP_PREFIX}{group_number:07d}" if group_number else ""
