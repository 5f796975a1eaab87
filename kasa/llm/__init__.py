"""Preparing text for language-model training: scoring, near-duplicates, mixing, tokens, archives, chats.

Python workers receive this subpackage by value, so executors need numpy and
pyarrow but not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
