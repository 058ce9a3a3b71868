"""Incremental upserts into Parquet tables, with a cost proportional to the changes rather than the table size.

An upsert publishes only its own rows, as a release whose manifest lists the earlier releases it is layered on.
Reads deduplicate to the latest row per key (merge-on-read). Once enough changes accumulate, the next upsert compacts
the layers into self-contained tables. The first upsert after another job has published also compacts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators.ordering import top_n_per_key
from staywise.sources import files
from staywise.sources.releases import Release, find_current, publish

MAX_LAYERS = 32
MAX_CHANGED_FRACTION = 0.25

_MANIFEST = "layers"
_EMPTY_MANIFEST = {"layers": [], "base_rows": 0, "changed_rows": 0}


def upsert(
    spark: SparkSession,
    location: str,
    changes: dict[str, DataFrame],
    keys: Mapping[str, str],
    version_columns: Sequence[str],
) -> None:
    """Atomically upsert rows into the named tables. Each DataFrame in ``changes`` must have at most one row per key.

    A row replaces the stored one only if its ``version_columns`` are greater, or if the stored row lacks them,
    so replayed and out-of-order changes are safe. The input DataFrames are read twice and should be cached.
    """

    def count_rows(tables: dict[str, DataFrame]) -> int:
        return sum(
            df.count()
            for df in {keys[name]: df for name, df in tables.items()}.values()
        )

    previous = find_current(spark, location)
    incoming_count = count_rows(changes)
    if previous and not incoming_count:
        return
    manifest = (
        previous.read_json(_MANIFEST)
        if previous and is_upserted(previous)
        else dict(_EMPTY_MANIFEST)
    )
    manifest |= {
        "keys": dict(keys),
        "newest_by": list(version_columns),
        "changed_rows": manifest["changed_rows"] + incoming_count,
    }
    should_compact = (
        manifest["changed_rows"] >= MAX_CHANGED_FRACTION * manifest["base_rows"]
        or len(manifest["layers"]) >= MAX_LAYERS
    )
    if should_compact and previous:
        changes = _merge_with_stored(previous, manifest, changes)
    with publish(spark, location) as release:
        written_tables = release.write_tables(changes)
        if should_compact:
            manifest |= _EMPTY_MANIFEST | {
                "base_rows": count_rows(written_tables) if previous else incoming_count
            }
        release.write_json(
            _MANIFEST, manifest | {"layers": [*manifest["layers"], release.name]}
        )


def is_upserted(release: Release) -> bool:
    """Return whether the release was written by ``upsert``."""
    return release.has(f"{_MANIFEST}.json")


def read_upserted(release: Release, name: str) -> DataFrame:
    """Read an upserted table as of ``release``, with one row per key."""
    manifest = release.read_json(_MANIFEST)
    df = _read_all_versions(release, name)
    return (
        df if len(manifest["layers"]) == 1 else _get_latest_per_key(df, manifest, name)
    )


def _merge_with_stored(
    previous: Release, manifest: dict, changes: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    release_by_table = {
        name: find_current(previous.spark, previous.folder, f"{name}.parquet")
        for name in changes
    }
    if not any(release_by_table.values()):
        raise ValueError(
            f"{previous.location} holds another job's output; upserts need a location of their own."
        )
    merged = {}
    for name, df in changes.items():
        if release_by_table[name]:
            df = df.unionByName(
                _read_all_versions(release_by_table[name], name),
                allowMissingColumns=True,
            ).select(*df.columns)
        merged[name] = _get_latest_per_key(df, manifest, name)
    return merged


def _read_all_versions(release: Release, name: str) -> DataFrame:
    layers = (
        release.read_json(_MANIFEST)["layers"]
        if is_upserted(release)
        else [release.name]
    )
    return release.spark.read.parquet(
        *(files.join(release.location, layer, f"{name}.parquet") for layer in layers)
    )


def _get_latest_per_key(rows: DataFrame, manifest: dict, name: str) -> DataFrame:
    return top_n_per_key(
        rows,
        [manifest["keys"][name]],
        [F.desc(column) for column in manifest["newest_by"]],
    )
