"""Operators for preparing language-model training corpora at scale.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to the
landed tables ``documents``, ``embeddings``, ``labels``, ``benchmark`` and ``pages``.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so workers need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
