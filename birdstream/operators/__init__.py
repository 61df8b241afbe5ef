"""DataFrame operators of the post pipelines; each takes and returns DataFrames."""
