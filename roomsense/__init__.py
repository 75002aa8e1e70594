"""roomsense: room occupancy analytics on Apache Spark.

Device messages are ingested into a measurement store, rooms bind a CO2
sensor and a camera to a time interval, CO2 readings are aligned with camera
people-counts and turned into rate-of-change features, and small neural
regressors are trained and applied to estimate how many people a room holds
from CO2 alone.  Camera frames, detections and depth maps are processed as
tables to count people and estimate room extent.

Every job is a function from DataFrames to a DataFrame; the ``plans`` package
wires them to tables stored as Parquet.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
