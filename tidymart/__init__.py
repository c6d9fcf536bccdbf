"""tidymart: cleaning, integrity auditing and normalization of raw online-shop tables on Spark.

The package turns raw retail and clickstream exports into a clean layer and then into a
normalized 13-table model. Every step is a lazy ``DataFrame -> DataFrame`` transform built
from Spark's built-in expressions, so Catalyst plans, prunes and distributes the work.

Subpackages:

- ``sources``: explicit schemas, table and lookup readers, and writers to new locations.
- ``functions``: column expressions shared by the operators (timestamp parsing, sentinels, keys).
- ``operators``: reusable transforms: value repair, lookups, duplicates, dimensions, audits, sessions.
- ``plans``: the shop jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
- ``streaming``: Structured Streaming versions of the event cleaning and session jobs.
"""

__version__ = "0.1.0"
