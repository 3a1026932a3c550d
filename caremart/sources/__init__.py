"""Reading, staging, publishing and writing tables."""
