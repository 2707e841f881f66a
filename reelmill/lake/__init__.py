"""Data lake zones, from source files to report tables, and the incremental loads that update them."""
