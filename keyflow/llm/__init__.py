"""Preparation of training text for language models, one operator per module.

:mod:`keyflow.llm.jobs` applies each operator to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so it need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
