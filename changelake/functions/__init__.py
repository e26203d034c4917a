"""Column-level functions: wire type conversion and change envelope parsing."""
