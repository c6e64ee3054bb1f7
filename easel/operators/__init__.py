"""Column-level operators on catalogue DataFrames."""
