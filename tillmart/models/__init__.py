"""Segmentation, forecasting and recommendation models, trained with Spark MLlib.

Each predictive job holds out the most recent period, trains only on earlier data, and returns its
predictions alongside the actuals. To forecast beyond the end of the data, set ``holdout_days`` or
``holdout_months`` to 0.
"""
