"""Analytical reports. Each takes DataFrames, usually clean trips and zones, and returns a DataFrame.

Where possible, trips are pre-aggregated before window functions and lookup joins. This limits
skew, because a busy zone or route contributes only one row per task to the shuffle.
"""
