"""Change data capture (CDC): publishing, decoding, merging and auditing row-level change logs."""
