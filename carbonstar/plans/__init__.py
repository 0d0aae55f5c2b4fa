"""Execution planning helpers for broadcast decisions, lineage truncation and concurrent actions."""
