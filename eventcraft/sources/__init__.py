"""Reading and writing: input tables, landing folders, seeds, exports and published tables."""
