"""Jobs: read the stored tables below a root folder, run one operator chain
with its default parameters, and return (and where the job stores data, write)
the result.  Each job is a function ``(spark, root) -> DataFrame``.

Next to a job, a ``*_SQL`` constant states the same result in plain SQL over
the tables as views; the tests compare the two.
"""
