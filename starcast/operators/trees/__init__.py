"""Regression trees and random forests over sparse vectors, stored as DataFrames of nodes.

Text vectors have millions of features, of which a document uses a few dozen. The tree learners
in ``pyspark.ml`` densify every row, so these operators instead process only the stored entries
and infer the zeros from node totals.

Points have a ``point_id``, a ``label`` and a sparse vector ``features``. Nodes have ``tree_no``,
``node_id``, ``tree_level``, ``prediction`` and, unless they are leaves, ``feature``,
``threshold``, ``left_id`` and ``right_id``. Weights less than or equal to the threshold go left.
The ``by`` columns identify independent models in both points and nodes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
