"""simkit: item-to-item similarity on Spark.

From a table of (user, item, rating) rows, simkit pairs the items each user
rated, sums the Pearson moments of every ordered item pair, keeps pairs with
enough support and reports neighbours per item. It also reads and writes the
delimited text and stored pair/top tables those jobs exchange, and counts
words over text collections.

Every operator is a function from DataFrame to DataFrame, so users compose
them with ``DataFrame.transform`` and let Catalyst plan the whole job.
"""

import sys

from pyspark import cloudpickle

from simkit.session import build_session, scratch_path

# The few pandas functions shipped to Python workers (per-user pairing in
# the stream, heavy-hitter summaries) are pickled by value, so executors
# run them without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "scratch_path"]
