"""mercator: commodity trade analytics on Apache Spark.

Reads semicolon-delimited trade record lines (or an already typed trade table),
computes transaction counts and total, mean and maximum trade values by year,
commodity, trade flow, unit type and category, flags and quarantines lines that
cannot be read, and writes the results as sorted text reports. Batch jobs are
plain DataFrame functions; the same rules run incrementally with Structured
Streaming over a message feed or a folder of landed files.
"""

__version__ = "0.1.0"
