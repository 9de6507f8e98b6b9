"""quarry: PySpark jobs that take raw taxi, video and rental-listing data through cleaning,
dimensional models, reports and fare models.

Every public job is a function of DataFrames (or of a SparkSession and the folder that holds the
input tables) that returns a lazy DataFrame, so Catalyst plans each report end to end.
"""

__version__ = "0.1.0"
