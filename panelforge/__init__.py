"""Panel harmonization on Spark.

Turns yearly extracts with drifting column sets into typed, consistently
named longitudinal tables, merges sources by precedence with an audit of
conflicts, and produces quality gates, column profiles and dictionaries.
"""

__version__ = "0.1.0"
