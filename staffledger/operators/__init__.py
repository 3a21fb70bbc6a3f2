"""DataFrame transformations.

Operators do not commit; the jobs in ``plans`` do. Some trigger Spark jobs eagerly, to detect skewed
keys or to checkpoint an intermediate result to the shared directory.
"""
