"""Prepare text, web pages and embeddings as training data for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value and
shipped with each job, so executors need only the third-party packages that the job uses.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
