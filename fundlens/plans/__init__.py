"""Fund jobs composed from the operators; each takes DataFrames and returns one."""
