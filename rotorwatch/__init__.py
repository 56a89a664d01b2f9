"""Fault prediction for wind-turbine fleets on Apache Spark."""

__version__ = "0.2.0"
