"""Where jobs write: the session's shared folder, never a private one on a cluster."""

from __future__ import annotations

import pytest

from tidymart.session import new_location, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, registered=None):
        self.master = master
        self.registered = registered

    def getCheckpointDir(self):
        return self.registered

    def setCheckpointDir(self, folder):
        self.registered = f"file:{folder}/registered"


class _Session:
    def __init__(self, conf_value, master, registered=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, registered)


def test_setting_wins_and_is_registered():
    s = _Session("s3a://bucket/shared/", "spark://cluster:7077")
    assert shared_dir(s) == "s3a://bucket/shared"
    assert s.sparkContext.registered is not None
    assert new_location(s, "model").startswith("s3a://bucket/shared/model-")


def test_registered_folder_is_used_when_setting_is_absent():
    s = _Session(None, "spark://cluster:7077", registered="hdfs://nn/ckpt/abc")
    assert shared_dir(s) == "hdfs://nn/ckpt/abc"


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, "spark://cluster:7077"))


def test_local_session_gets_a_private_registered_folder():
    s = _Session(None, "local[4]")
    folder = shared_dir(s)
    assert folder.endswith("/registered") and shared_dir(s) == folder
