"""driftnet: DataFrame and Structured Streaming jobs for crawl, search and social-feed data.

Every operator is a plain function from DataFrames to DataFrames, so jobs compose with
``DataFrame.transform`` and Catalyst sees one declarative plan per job.
"""

__all__ = ["session"]
