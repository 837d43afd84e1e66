"""Scans of stored tables and delivered files, crosswalk loading, and partitioned sinks."""
