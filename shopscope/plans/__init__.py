"""Jobs over a dataset folder: read the raw tables, run operators, write outputs."""
