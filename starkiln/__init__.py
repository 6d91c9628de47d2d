"""Starkiln: warehouse jobs on PySpark, from raw files to star schemas and reports.

The layers build on one another in this order:

- ``functions``: column expressions.
- ``sources``: reading and writing files, tables and databases.
- ``operators``: generic, dataset-agnostic DataFrame transformations.
- ``plans`` and ``streaming``: the taxi, food-delivery and customer jobs.
"""

__version__ = "0.1.0"
