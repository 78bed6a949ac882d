"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and layout.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is treated as
empty, every row is a document even if its id is null or duplicated, extra columns pass through, added columns
overwrite existing columns of the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
