"""Drill-down views that expose each intermediate report step as its own table.

Use them to debug a metric: they show filter output, join matches, and aggregates before ranking or
formatting. They run the same operators as the reports.
"""
