"""Emergency-department patient-flow warehouse on Spark.

Raw visit records, ward bed readings and monthly provider returns move through
raw, clean and reporting layers. Every step is a DataFrame transformation, so
the same code runs on one machine or on a cluster.
"""

__version__ = "0.1.0"
