"""Output folders: fresh run folders and input keys that follow the files."""

from __future__ import annotations

import os
import tempfile
import time

from couponflow.plans.workspace import checkpoint_root, input_key, new_run


def test_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root and root == checkpoint_root(spark)


def test_new_runs_are_fresh_and_ordered():
    parent = tempfile.mkdtemp(prefix="runs-test-")
    a = new_run(parent)
    time.sleep(0.001)
    b = new_run(parent)
    assert a != b and sorted([b, a]) == [a, b]


def test_input_key_follows_file_changes():
    path = os.path.join(tempfile.mkdtemp(prefix="key-test-"), "t.parquet")
    with open(path, "w") as f:
        f.write("a")
    first = input_key(path)
    assert first == input_key(path)
    with open(path, "w") as f:
        f.write("abc")
    assert input_key(path) != first
