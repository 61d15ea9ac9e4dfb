"""marquee: movie-ratings analytics on Spark DataFrames.

Reports (most-rated, top-rated, genre preferences per audience segment), the
line-oriented export readers and writers behind them, data-quality and
maintenance jobs, sketches, graph and recommendation jobs, and Structured
Streaming jobs over the rating event stream. Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst plans
and distributes the work.
"""

__version__ = "0.1.0"
