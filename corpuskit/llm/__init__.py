"""Operators that prepare training text for language models.

Each module holds one operator; ``jobs`` applies them to whole tables.  Functions that run
inside tasks are shipped with the job, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
