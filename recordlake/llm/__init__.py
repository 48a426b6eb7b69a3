"""Preparing text for language-model training: filters, near-copies, tokens and packing.

Each module holds one operator with a general interface; :mod:`recordlake.llm.queries`
applies them to the published tables.  Functions that run in Spark's Python
workers are sent with the job, so executors need the third-party libraries only.
"""

from recordlake._ship import ship_by_value

ship_by_value(__name__)
