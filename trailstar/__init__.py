"""trailstar: a dimensional warehouse for geocaching and sales data, built on Spark DataFrames.

The package turns raw operational tables (visit logs, hunters, treasures, stages, weather
responses, XML geography exports, sales orders and rep extracts) into star schemas and the
reports read from them.  Every job is a DataFrame-in / DataFrame-out function; Spark plans,
partitions and shuffles the work.
"""

__all__ = ["session", "schemas", "store"]
