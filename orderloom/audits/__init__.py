"""Data quality checks for the blob store, export files and stored orders."""
