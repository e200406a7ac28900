"""Generic DataFrame transformations that work on any set of tables."""
