"""starmart: a Spark-native music-listening data warehouse.

Raw app event logs and a song catalogue are loaded into typed, validated
staging tables, turned into a star schema (a song-play fact with user, song,
artist and time dimensions) and queried for listener and catalogue
analytics.  Every job is a DataFrame plan: Catalyst chooses the physical
strategy, and Python only appears where a built-in expression cannot state
the rule.
"""

__all__ = ["schemas", "session"]
