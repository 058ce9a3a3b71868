"""Atomic publishing of job outputs as versioned releases.

Each run writes a new numbered directory under its output location and adds a completion marker last. Readers
use the highest-numbered complete release. As a result, partial output is never visible, a job can read from
the location it publishes to, and nothing is ever deleted.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from fnmatch import fnmatch
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staywise.session import run_in_parallel
from staywise.sources import files, scratch
from staywise.sources.buckets import read_bucketed, write_bucketed

_PREFIX = "release-"
_NAME_PATTERN = _PREFIX + "[0-9]" * 8
_STARTED = "_STARTED"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Release:
    """A versioned output directory containing the tables and documents of one run."""

    spark: SparkSession
    location: str
    name: str

    @property
    def folder(self) -> str:
        return files.join(self.location, self.name)

    def path(self, artifact: str) -> str:
        return files.join(self.folder, artifact)

    def has(self, artifact: str) -> bool:
        return files.exists(self.spark, self.path(artifact))

    def write_table(self, name: str, rows: DataFrame, buckets: int = 0) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps don't recompute it.

        If ``buckets`` is nonzero, the table is bucketed by its first column.
        """
        path = self.path(f"{name}.parquet")
        if buckets:
            bucket_spec = {"key": rows.columns[0], "buckets": buckets}
            write_bucketed(rows, path, **bucket_spec)
            self.write_json(f"{name}.buckets", bucket_spec)
        else:
            rows.write.parquet(path)
        return self.read_table(name, rows.schema)

    def write_tables(
        self, tables: dict[str, DataFrame], buckets: int = 0
    ) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and read them back."""
        written_dfs = run_in_parallel(
            self.spark,
            [partial(self.write_table, *table, buckets) for table in tables.items()],
        )
        return dict(zip(tables, written_dfs))

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        path = self.path(f"{name}.parquet")
        if self.has(f"{name}.buckets.json"):
            return read_bucketed(self.spark, path, **self.read_json(f"{name}.buckets"))
        return self.spark.read.load(path, "parquet", schema)

    def write_csv(self, name: str, rows: DataFrame) -> None:
        """Write CSV with a header and RFC 4180 quoting, preserving leading and trailing whitespace."""
        rows.write.csv(
            self.path(f"{name}.csv"),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_text(self, artifact: str, text: str | Iterable[str]) -> None:
        files.write_text(self.spark, self.path(artifact), text)

    def write_json(self, name: str, document: Any) -> None:
        self.write_text(f"{name}.json", _as_json(document, indent=2))

    def write_document(self, name: str, sections: dict[str, Any]) -> None:
        """Write a JSON object, streaming each DataFrame section as an ordered array of all its rows."""
        self.write_text(f"{name}.json", _iter_json_chunks(sections))

    def update_document(self, name: str, **sections: Any) -> None:
        """Upsert ``sections`` into a copy of the latest published document, or create one if none exists."""
        previous_release = find_current(self.spark, self.location, f"{name}.json")
        self.write_document(
            name,
            (previous_release.read_json(name) if previous_release else {}) | sections,
        )

    def read_json(self, name: str) -> Any:
        return json.loads(files.read_text(self.spark, self.path(f"{name}.json")))


@contextmanager
def publish(
    spark: SparkSession, location: str | None, resume: bool = False
) -> Iterator[Release]:
    """Open the next release at ``location`` and commit it when the block exits without an error.

    With ``resume``, reuse the latest release if it is incomplete. If no location is given, the
    release is written to a new scratch directory.
    """
    location = location or scratch.new_scratch_path(spark, "output")
    latest_release = next(_iter_releases_newest_first(spark, location), None)
    if resume and latest_release and not latest_release.has(_COMPLETE):
        release = latest_release
    else:
        version = (
            int(latest_release.name.removeprefix(_PREFIX)) + 1 if latest_release else 1
        )
        release = Release(spark, location, f"{_PREFIX}{version:08d}")
        # If two concurrent runs pick the same version, the second fails here instead of writing to the same release.
        release.write_text(_STARTED, "")
    yield release
    release.write_text(_COMPLETE, "")


def find_current(
    spark: SparkSession, location: str, artifact: str = _COMPLETE
) -> Release | None:
    """Return the latest complete release at ``location`` that contains ``artifact``, or None.

    If ``location`` is itself a release directory, search its parent location as of that release.
    """
    location, as_of = split_release(location)
    candidates = (
        release
        for release in _iter_releases_newest_first(spark, location, artifact)
        if not as_of or release.name <= as_of
    )
    return next((release for release in candidates if release.has(_COMPLETE)), None)


def split_release(path: str) -> tuple[str, str | None]:
    """Split a release directory into ``(location, release name)``. Return ``(path, None)`` for any other path."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    return (parent or ".", name) if fnmatch(name, _NAME_PATTERN) else (path, None)


def pin_current_release(spark: SparkSession, location: str) -> str:
    """Return a path to the current snapshot of ``location`` that is unaffected by later releases."""
    release = find_current(spark, location)
    return (
        release.folder
        if release
        else files.join(split_release(location)[0], f"{_PREFIX}{0:08d}")
    )


def list_earlier_releases(release: Release) -> list[Release]:
    """List earlier releases at the same location, newest first, including incomplete ones."""
    return [
        other
        for other in _iter_releases_newest_first(release.spark, release.location)
        if other.name < release.name
    ]


def require_current(spark: SparkSession, location: str) -> Release:
    """Like ``find_current``, but raise ``FileNotFoundError`` if nothing has been published."""
    release = find_current(spark, location)
    if release is None:
        raise FileNotFoundError(f"Nothing has been published at {location}.")
    return release


def iter_records(rows: DataFrame) -> Iterator[dict]:
    """Iterate over all rows as dicts for JSON output, fetching one partition at a time."""
    return (row.asDict(recursive=True) for row in rows.toLocalIterator())


def _iter_json_chunks(sections: dict[str, Any]) -> Iterator[str]:
    yield "{"
    for section_index, (name, section) in enumerate(sections.items()):
        yield f"{',' if section_index else ''}\n  {_as_json(name)}: "
        if isinstance(section, DataFrame):
            yield "["
            yield from (
                f"{',' if row_index else ''}\n    {_as_json(row)}"
                for row_index, row in enumerate(iter_records(section))
            )
            yield "\n  ]"
        else:
            yield _as_json(section)
    yield "\n}\n"


def _as_json(value: Any, indent: int | None = None) -> str:
    return json.dumps(value, indent=indent, ensure_ascii=False, default=_json_default)


def _iter_releases_newest_first(
    spark: SparkSession, location: str, *artifact_parts: str
) -> Iterator[Release]:
    names = files.list_matching_names(
        spark, location, files.join(_NAME_PATTERN, *artifact_parts)
    )
    return (Release(spark, location, name) for name in reversed(names))


def _json_default(value: Any) -> float | str:
    return float(value) if isinstance(value, Decimal) else value.isoformat()
