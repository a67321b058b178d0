"""Graph operators. They take a ``Graph`` or DataFrames from any source and return DataFrames."""
