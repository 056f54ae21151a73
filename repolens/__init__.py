"""repolens: Spark jobs for software-activity analytics.

Commit histories, web-server logs, book text and ordered per-student lists are
read as DataFrames and analysed with Spark's built-in operators, so Catalyst
prunes columns, pushes filters into the Parquet scan and plans the shuffles.
"""

__all__ = ["session"]
