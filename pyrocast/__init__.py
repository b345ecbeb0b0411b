"""pyrocast: wildfire detection analytics and weekly fire-risk forecasting on Spark.

The package turns satellite fire detections into cleaned detection tables,
calendar rollups, profiles, model features, gradient-boosted forecasts and
risk tiers. Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans, prunes and distributes
the work.
"""

__version__ = "0.1.0"
