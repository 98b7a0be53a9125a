"""Forecasting, prediction and clustering models.

All models are trained on integer sums, which do not depend on the order of addition. Training is therefore
deterministic: the same trips produce an identical model regardless of partitioning or task retries.
"""
