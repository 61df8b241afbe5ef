"""Jobs: each reads the stored tables from a data folder and returns a DataFrame."""
