"""Jobs that write tables: clean, stage, load, refresh and maintain."""
