"""Text corpus preparation for language model training: filtering, deduplication, redaction and mixing.

Every operator returns its input rows with result columns added. Input columns with the same name as
a result column are overwritten; all others pass through unchanged, regardless of name. Empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
