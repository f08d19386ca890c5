"""Operators that turn a corpus of documents into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Every input row
is a document, even if its id is null or duplicated. Added columns overwrite input columns with the
same names, and all other columns pass through unchanged. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
