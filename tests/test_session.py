from types import SimpleNamespace

import pytest

from runlens.session import run_concurrently, get_shared_dir


def _make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Build a stub SparkSession, since tests can't start a real session on a different master."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = _make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_stub_session(master, {}))


def test_local_session_reuses_shared_dir():
    session = _make_stub_session("local[2]", {})
    assert get_shared_dir(session) == get_shared_dir(session)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    assert run_concurrently(spark, []) == []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
