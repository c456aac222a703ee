"""Tests for the checkpoint and scratch directories that store intermediate results."""

from unittest.mock import Mock

import pytest

from roadledger.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    materialize,
    scratch_space,
    get_shared_dir,
)
from roadledger.sources.files import Location


def make_mock_session(
    spark,
    master: str,
    configured_dir: str | None = None,
    current_dir: str | None = None,
) -> Mock:
    session = Mock(
        _jvm=spark._jvm, _jsc=spark._jsc, conf={CHECKPOINT_SETTING: configured_dir}
    )
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = current_dir
    return session


def test_cluster_requires_shared_checkpoint_dir(spark):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_mock_session(spark, "yarn"))


@pytest.mark.parametrize(
    "current, moves", [(None, 1), ("file:/other/1", 1), ("file:/shared/1", 0)]
)
def test_session_config_determines_checkpoint_dir(spark, current, moves):
    session = make_mock_session(spark, "yarn", "/shared/", current)
    get_shared_dir(session)
    calls = session.sparkContext.setCheckpointDir.call_args_list
    assert [call.args for call in calls] == [("/shared/",)] * moves


def test_scratch_space_deletes_only_data_materialized_inside_it(spark):
    retained_df = materialize(spark.range(3))
    with scratch_space(spark):
        scratch_dfs = run_concurrently(
            spark, lambda size: materialize(spark.range(size)), [1, 2]
        )
        files = [
            Location(spark, path)
            for df in scratch_dfs.values()
            for path in df.inputFiles()
        ]
        assert all(
            file.exists() and file.uri.startswith(get_shared_dir(spark))
            for file in files
        )
    assert files and not any(file.exists() for file in files)
    assert retained_df.count() == 3
