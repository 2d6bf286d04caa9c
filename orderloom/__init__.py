"""PySpark order analytics for a group of online shops, from export ingestion to customer segmentation."""

__version__ = "0.1.0"
