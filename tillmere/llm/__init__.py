"""Preparing text corpora for language-model training: scoring, de-duplication, decontamination and mixing.

Documents are DataFrames with an integer `doc_id` and a `text`; other columns are allowed under any name.
Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry their code with them, so executors need not have this package installed. A class that
# goes to tasks must therefore have no method that starts jobs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
