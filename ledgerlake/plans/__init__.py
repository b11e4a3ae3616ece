"""Named jobs: each takes (spark, folder of source tables) and returns a DataFrame."""
