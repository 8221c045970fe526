"""ticketlake: incremental ELT and lifecycle reporting for service-request tickets on Spark.

Tickets arrive as versions (one row per change). The library extracts new versions above a
high-water mark, keeps each ticket's newest version in a *current* table while archiving the
superseded ones to *history*, holds rows back for a data-driven settling period before
upserting them into a *settled* table, and reports lifecycle metrics (total, active, closed,
never opened, mean days open) by city, day, department, intake channel and type.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming so that Catalyst
plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
