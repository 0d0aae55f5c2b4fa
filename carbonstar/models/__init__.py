"""Statistical models: imputation, segmentation, forecasting, effect estimation and anomaly scoring.

Models are fitted on counts and sums that Spark aggregates over all facts, never on a sample.
"""
