"""Shared folder resolution for checkpoints and run folders."""

import pytest

from postmill import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, ckpt=None):
        self.master, self.ckpt = master, ckpt

    def getCheckpointDir(self):
        return self.ckpt

    def setCheckpointDir(self, path):
        self.ckpt = path


class _Session:
    def __init__(self, master, conf=None, ckpt=None):
        self.conf, self.sparkContext = _Conf(conf), _Context(master, ckpt)


def test_setting_wins():
    s = _Session("spark://cluster:7077", conf="hdfs://shared/ckpt/")
    assert session.shared_root(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.ckpt == "hdfs://shared/ckpt/"


def test_cluster_without_setting_is_an_error():
    with pytest.raises(ValueError):
        session.shared_root(_Session("yarn"))


def test_local_mode_without_setting_gets_a_fresh_folder():
    s = _Session("local[2]")
    root = session.shared_root(s)
    assert root and s.sparkContext.ckpt == root
    assert session.run_folder(s, "x").startswith(root + "/postmill/x-")
