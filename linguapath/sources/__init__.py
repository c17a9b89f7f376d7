"""Reading and cleaning the source tables."""
