"""marketframe: market-data jobs expressed as Spark DataFrame plans.

Every operator is a function from DataFrames to a DataFrame.  Job wrappers in
``marketframe.plans`` read the stored tables from a root folder, apply the
operators with their default parameters and return (or store) the result.
"""

__version__ = "0.1.0"
