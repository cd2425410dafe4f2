"""Data sources and sinks: table folders, scratch space, feeds and relational databases."""
