"""starmart: a PySpark library that loads a marketplace star-schema warehouse and keeps its
monthly customer report up to date.

Layers:

* ``starmart.sources``    read the raw order feeds with declared schemas and flatten them.
* ``starmart.functions``  column expressions shared by the operators (periods, rounding, ...).
* ``starmart.operators``  pure DataFrame -> DataFrame transformations (no I/O).
* ``starmart.plans``      jobs that read inputs, run operators and write versioned tables.
* ``starmart.streaming``  Structured Streaming jobs over the order feeds.
"""

__all__ = ["schemas"]
