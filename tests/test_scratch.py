"""Intermediate results are checkpointed to a folder shared by all nodes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillsight.errors import TillsightError
from tillsight.plans.scratch import SHARED_FOLDER_SETTING, materialize, shared_folder


def test_materialize_checkpoints_to_configured_shared_folder(spark):
    folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(folder.glob("*/rdd-*"))
    materialized = materialize(spark.range(3))
    assert set(folder.glob("*/rdd-*")) - existing_checkpoints
    assert materialized.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_does_not_fall_back_to_temp_folder_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TillsightError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
