"""Spark jobs for a movie recommender, its note store and its monitoring.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and writers, and ``streaming`` incremental table updates. ``plans`` composes them into jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
