"""Generic table operators: DataFrames in, DataFrames out, parameterised by keys and columns."""
