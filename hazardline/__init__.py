"""Industrial safety analytics on Spark, combining sensor readings, badge pings, permits and maintenance logs."""

__version__ = "0.1.0"
