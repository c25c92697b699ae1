"""Column functions that transform one or two input columns into a cleaned or parsed column."""
