"""What tasks run loads in a process that lacks this package, as executors may."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from aerotide.llm import bpe, factor_model, near_duplicates, passages, suffixes, token_files, whitening
from aerotide.llm.cover_tree import build, search

LOAD = "import pickle, sys; assert 'aerotide' not in sys.modules; pickle.load(sys.stdin.buffer)"


@pytest.mark.parametrize("function", [
    near_duplicates._summarise, near_duplicates._compare, near_duplicates._post(None, 3, 8), suffixes._runs_of_texts(50, 8), suffixes._sort_suffixes(50),
    suffixes._cut(50), factor_model.features, factor_model.raw_scores, passages.repeated_passages, bpe.PairEncoder, token_files.StretchEncoder,
    whitening.polar_factor, build, search], ids=lambda f: f.__qualname__)
def test_functions_load_without_the_package(function, tmp_path):
    near_duplicates.RollingHash(np.arange(5, dtype=np.uint64))  # leaves powers behind
    found = subprocess.run([sys.executable, "-c", LOAD], input=cloudpickle.dumps(function), cwd=tmp_path, capture_output=True,
                           env={"PYTHONPATH": ":".join(p for p in sys.path if "site-packages" in p)})
    assert found.returncode == 0, found.stderr.decode()[-2000:]
