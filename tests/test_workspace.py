"""Where jobs keep their own state: the configured shared folder, never a local one on a cluster."""

import pytest

from tripmart.sources.workspace import new_work_dir, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in with just the settings the workspace reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_the_configured_folder_is_used():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ck/"})
    assert work_root(s) == "hdfs://shared/ck"
    assert new_work_dir(s, "x").startswith("hdfs://shared/ck/tripmart/x-")


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_root(_Session("k8s://cluster"))


def test_a_local_session_gets_a_folder_of_its_own():
    s = _Session("local[2]")
    root = work_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root
