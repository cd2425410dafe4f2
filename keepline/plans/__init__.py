"""The model graph: staging and intermediate views over the landing tables, and the four marts."""
