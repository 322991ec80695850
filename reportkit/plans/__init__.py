"""Jobs over a folder of hub tables: each query takes (spark, base_dir) and returns a DataFrame."""
