"""Sales and customer reports over the stored orders."""
