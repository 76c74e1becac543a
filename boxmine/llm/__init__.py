"""Text corpus preprocessing for language model training.

Each module provides one DataFrame-to-DataFrame operator. Documents have the columns
``doc_id, text, lang, source``, and an operator reads only those it names. All columns are
nullable, and inputs may be empty or contain duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with the tasks, so executors need its dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
