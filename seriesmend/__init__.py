"""seriesmend: cleaning and gap filling of sensor time series on Spark.

Every public function takes and returns DataFrames, so operators compose with
``DataFrame.transform`` and Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
