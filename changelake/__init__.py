"""changelake: change-data-capture on stock Apache Spark.

Turns a captured change topic (database row changes as JSON envelopes) into a
keyed, route-partitioned Parquet lake table, with the surrounding capture,
validation, history and monitoring jobs expressed as DataFrame and Structured
Streaming operators.
"""

from changelake.spec import BUS_REPORTS, Field, TableSpec

__all__ = ["BUS_REPORTS", "Field", "TableSpec"]
