"""End-to-end jobs over the stored tables, one function per report or table."""
