"""Reading and writing wagering tables."""
