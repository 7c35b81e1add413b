"""Vehicle-sales analytics on Spark: cleaning, reporting, segmentation, modelling and forecasting."""

__version__ = "0.1.0"
