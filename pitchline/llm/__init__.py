"""Operators for preparing text corpora: deduplicate, scan, extract, mix, score, encode and search.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the job, so they need no installed copy there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
