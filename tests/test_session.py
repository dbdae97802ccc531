"""Shared-folder rules and the library archive."""

import os
import types
import zipfile

import pytest

from wagerlens import session


def fake_spark(master, root=None):
    conf = types.SimpleNamespace(get=lambda key, default=None: root, set=lambda key, value: None)
    context = types.SimpleNamespace(master=master, getConf=lambda: conf, getCheckpointDir=lambda: "set")
    return types.SimpleNamespace(conf=conf, sparkContext=context)


def test_a_cluster_needs_a_named_checkpoint_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(fake_spark("spark://head:7077"))


def test_a_remote_checkpoint_folder_is_used_as_named():
    assert session.checkpoint_root(fake_spark("yarn", "hdfs://store/tmp/")) == "hdfs://store/tmp"


def test_archive_is_a_local_file_holding_the_package():
    path = session.library_archive()
    assert os.path.isfile(path)
    assert "wagerlens/session.py" in zipfile.ZipFile(path).namelist()
