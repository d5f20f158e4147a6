from types import SimpleNamespace

import pytest

from anaquel.scratch import materialize, get_shared_folder


def _create_mock_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda path: None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(_create_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared/app"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_create_mock_session(master, None))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
