"""Sales-operations analytics on Spark DataFrames.

Quote-to-order reporting, reporting hierarchies, row visibility and access
decisions, commercial rule audits, billing document assembly, grant
maintenance and save-event streams, each written as DataFrame
transformations over whole tables.
"""

__version__ = "0.1.0"
