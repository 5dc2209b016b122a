"""Operators that prepare text for training language models.

Functions that run in Python workers are sent to the executors by value, so a cluster needs no copy of
this package on its workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
