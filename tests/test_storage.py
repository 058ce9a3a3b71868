"""Tests for releases, upserts and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from staywise.session import create_local_df
from staywise.sources import scratch, upserts
from staywise.sources.releases import require_current, find_current, publish
from staywise.sources.tables import read_table


def test_interrupted_publish_keeps_previous_release_current(spark, tmp_path):
    location = str(tmp_path)
    with publish(spark, location) as first:
        first.write_table("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), publish(spark, location) as interrupted:
        interrupted.write_table("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert read_table(spark, location, "numbers").count() == 3
    with publish(spark, location) as third:
        third.write_table(
            "numbers", read_table(spark, location, "numbers").where("id > 0")
        )
    assert read_table(spark, location, "numbers").count() == 2
    assert read_table(spark, first.folder, "numbers").count() == 3


def test_publish_resumes_only_incomplete_release(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), publish(spark, str(tmp_path)) as interrupted:
        raise KeyboardInterrupt
    assert find_current(spark, str(tmp_path)) is None
    with publish(spark, str(tmp_path), resume=True) as resumed:
        assert resumed == interrupted
    with publish(spark, str(tmp_path), resume=True) as new_release:
        assert new_release != interrupted


def test_require_current_raises_when_release_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        require_current(spark, str(tmp_path / "nowhere"))


def test_write_document_preserves_all_rows_in_order(spark, tmp_path):
    with publish(spark, str(tmp_path)) as release:
        release.write_document(
            "numbers",
            {"many": spark.range(12_000), "none": spark.range(0), "note": {"é": 1}},
        )
    assert release.read_json("numbers") == {
        "many": [{"id": n} for n in range(12_000)],
        "none": [],
        "note": {"é": 1},
    }


def test_small_upserts_write_only_deltas_until_compaction(spark, tmp_path):
    location, expected = str(tmp_path), {}
    mixed_version_batch = [(1, 6), (2, 4)]
    initial_batch = [(key, 5) for key in range(40)]
    final_batch = [(key, 7) for key in range(35, 45)]
    batches = [initial_batch, mixed_version_batch, mixed_version_batch, [], final_batch]
    written_counts = []
    for batch in batches:
        changes_df = create_local_df(spark, batch, "key int, version int")
        upserts.upsert(
            spark, location, {"things": changes_df}, {"things": "key"}, ["version"]
        )
        expected |= {key: max(version, expected.get(key, 0)) for key, version in batch}
        assert sorted(
            map(tuple, read_table(spark, location, "things").collect())
        ) == sorted(expected.items())
        written_counts.append(
            spark.read.parquet(
                require_current(spark, location).path("things.parquet")
            ).count()
        )
    assert written_counts == [40, 2, 2, 2, 45]


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = scratch.materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(str(checkpoint_dir) in path for path in scratch.stage(df).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 things"):
        scratch.collect_bounded(spark.range(3), 2, "things")
