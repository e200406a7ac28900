"""Table definitions, business rule checks and reports for the lending library."""
