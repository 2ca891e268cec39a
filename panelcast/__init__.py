"""Weekly sales forecasting for many stores and departments, on Spark DataFrames."""

__version__ = "0.1.0"
