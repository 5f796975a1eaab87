"""The operators' Python workers must not need this package, which executors may lack."""

from __future__ import annotations

import os
import pickle
import subprocess
import sys

import pytest

from kasa.llm import perplexity, weak_labels

LOAD = """
import pickle, sys
class Refused:
    def find_spec(self, name, path=None, target=None):
        if name.split(".")[0] == "kasa":
            raise ImportError("no such package on this executor")
sys.meta_path.insert(0, Refused())
pickle.load(sys.stdin.buffer)
"""


@pytest.mark.parametrize("operator", [perplexity.judge_texts, weak_labels.classify])
def test_what_workers_get_loads_without_the_package(spark, documents, monkeypatch, operator):
    sent = []
    context = type(spark.sparkContext)
    broadcast = context.broadcast
    monkeypatch.setattr(context, "broadcast", lambda self, value: sent.append(value) or broadcast(self, value))
    texts = documents([(i, f"word{i} and some more words of text number {i % 7}. " * 9) for i in range(40)])
    assert operator(texts).count() == 40
    assert sent
    for value in sent:
        # Broadcast values are pickled by reference, as Spark does.
        data = pickle.dumps(value)
        done = subprocess.run([sys.executable, "-c", LOAD], input=data, capture_output=True, cwd="/", env={"PATH": os.environ["PATH"]})
        assert done.returncode == 0, done.stderr.decode()
