"""The jobs' logic as functions of DataFrames."""
