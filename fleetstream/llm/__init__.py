"""Operators that turn raw text and embeddings into language-model training data.

Every operator takes and returns DataFrames. Those with steps in Python run them in
Arrow batches inside Spark's tasks; their code travels with each task, so executors need
only the third-party packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
