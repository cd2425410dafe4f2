"""Structured Streaming jobs. Results are unaffected by batch boundaries, late or duplicate data and restarts."""
