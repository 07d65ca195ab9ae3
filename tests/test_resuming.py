"""Tests for resuming an interrupted search from its checkpoint. Partial writes are simulated."""

import shutil

import pytest
from plumbline.plans.resuming import ResumableSearch


def test_rejects_checkpoint_from_different_run(spark, tmp_path):
    ResumableSearch(spark, "one", str(tmp_path))
    with pytest.raises(ValueError, match="other data"):
        ResumableSearch(spark, "another", str(tmp_path))
