"""Monthly energy-feed warehouse built on Spark DataFrames.

Raw generation, retail-price and gas-price feeds are conformed into a star
schema of five dimensions and three facts, checked by data-quality gates,
published as one refresh, and analysed with DataFrame functions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
