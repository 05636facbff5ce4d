"""Operators that prepare text collections for training language models.

Quality and toxicity scoring, language identification, repeated-passage and
near-copy removal, benchmark decontamination, tokenization, sharding and
vector search, each over whole Spark tables.  Functions that run on executors
are pickled by value, so a job needs nothing installed there but the public
libraries it names.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
