"""Workforce and payroll analytics on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` table
schemas and storage, ``plans`` restartable batch jobs, ``streaming`` streaming jobs, ``models``
machine learning models and ``queries`` the standard queries over a directory of tables.
"""

__version__ = "0.1.0"
