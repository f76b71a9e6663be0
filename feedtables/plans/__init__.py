"""Jobs over a folder of feed tables: each takes (spark, folder) and returns a DataFrame."""
