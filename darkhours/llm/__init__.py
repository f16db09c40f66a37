"""Training corpus preparation: scans, classifiers, deduplication, search and packing.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
