"""Exact analyses beyond the dashboard: over time, and per employee, route and equipment type."""
