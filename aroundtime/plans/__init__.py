"""Jobs built from the operators.

Each module has DataFrame-level functions (tables in, DataFrame out) and, for
each job, a ``*_job(spark, data_dir)`` function that reads the input tables
from ``data_dir`` and returns the job's result.
"""

