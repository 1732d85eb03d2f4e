"""Operations on large text corpora for preparing language-model training data.

Each module holds one operation on DataFrames; `jobs` runs them over a folder
of tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Workers get this subpackage's functions along with each job, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
