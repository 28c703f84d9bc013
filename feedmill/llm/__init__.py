"""Operators that turn raw web text into training data for language models.

All operators follow these conventions; other behavior is documented per operator:

* Null text is treated as an empty string, and input text is never truncated.
* An empty input produces an empty result with the usual schema.
* Output columns replace input columns of the same name. Other input columns never collide with
  an operator's temporary columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
