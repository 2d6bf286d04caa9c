"""Batch jobs that load exports and maintain the stored tables."""
