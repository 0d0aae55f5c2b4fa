"""Approximate aggregations with known error, computed from bounded-size sketches and samples."""
