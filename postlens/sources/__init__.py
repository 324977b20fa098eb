"""Reading and writing tables, small artifacts and intermediate results."""
