"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: it takes DataFrames and returns DataFrames. The functions
taking ``(spark, tables_dir)`` apply an operator to a whole table of a table folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent along with their code, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
