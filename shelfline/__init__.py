"""shelfline: Spark jobs for daily store x product operations data.

The package turns landed daily sales and stock records into a clean panel, a
star-schema warehouse, per-record metrics and time-series features, KPI
reports and stock alerts for every store in one job, demand forecasts, and a
filtered similarity search over records rendered as text. Every function takes
and returns DataFrames and leaves the physical plan to Catalyst.
"""

__version__ = "0.1.0"
