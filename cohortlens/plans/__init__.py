"""Named jobs: each reads the tables of a data folder and returns a DataFrame."""
