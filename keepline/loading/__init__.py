"""Load rows into the landing tables, enforcing the source's constraints and validating them after the load."""
