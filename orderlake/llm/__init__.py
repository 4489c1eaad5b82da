"""Operators that prepare a corpus of documents and web pages for training language models.

Unless documented otherwise, an operator returns every input row, including duplicates, with its
output columns added. These overwrite input columns of the same name; all others pass through.
Null text is treated as empty, and an empty input produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
