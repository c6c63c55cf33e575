"""Reports as functions from DataFrames to DataFrames."""
