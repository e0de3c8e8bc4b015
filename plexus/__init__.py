"""plexus: friend-graph, review, news-text, rating and image analytics on Spark.

Every job is a function from DataFrames to DataFrames, planned by Catalyst.
Readers live in ``plexus.sources``, column expressions in ``plexus.functions``,
relational and ML building blocks in ``plexus.operators``, whole jobs in
``plexus.plans``, streaming jobs in ``plexus.streaming`` and report writers in
``plexus.sinks``.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers (vector helpers, batch scorers) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
