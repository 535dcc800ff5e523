"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
and beside it the job that applies it to a folder of tables. The operators
run Python inside Spark tasks on whole batches of texts (``textblocks``); the
subpackage is sent to the workers by value, so it needs no installation there.
"""

from aroundtime.config import ship_by_value

ship_by_value(__name__)
