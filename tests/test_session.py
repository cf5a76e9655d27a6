"""Where jobs keep their output."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from clickstats.session import checkpoint_root


def session(master: str, setting: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: setting), sparkContext=context)


def test_cluster_needs_a_shared_folder():
    assert checkpoint_root(session("yarn", "hdfs:/work/")) == "hdfs:/work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("yarn", None))


def test_local_session_gets_a_folder():
    assert checkpoint_root(session("local[2]", None))
