"""Tests for workspace storage and DataFrame staging."""

from types import SimpleNamespace

import pytest

from quayside.session import run_concurrently
from quayside.workspace import path_exists, scoped_stages, get_shared_root, stage


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_root_uses_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_root_does_not_fall_back_to_local_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_cluster_session({}))


def test_stage_counts_rows_and_discards_only_its_own_directory(spark):
    retained = stage(spark.range(0))
    discarded = stage(spark.range(10), small="id < 3")
    assert (retained.count, discarded.count, discarded.matches) == (0, 10, {"small": 3})
    assert discarded.path.startswith(get_shared_root(spark))
    discarded.discard()
    assert path_exists(spark, retained.path)
    assert not path_exists(spark, discarded.path)


def test_scoped_stages_cleans_up_stages_not_read_by_result(spark):
    stages = {"before": stage(spark.range(3))}

    def create_stage(name, df):
        stages[name] = stage(df)
        return stages[name].rows

    @scoped_stages
    def inner():
        [step_df] = run_concurrently(
            spark, lambda: create_stage("step", stages["before"].rows)
        )
        return create_stage("inner", step_df)

    @scoped_stages
    def outer():
        return create_stage("outer", inner()).where("id > 0")

    assert outer().count() == 2
    assert {
        name for name, staged in stages.items() if path_exists(spark, staged.path)
    } == {"before", "outer"}
