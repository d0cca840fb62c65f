"""Reading raw tables, typed loads and stored tables."""
