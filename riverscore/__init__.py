"""riverscore: surface-water quality analytics on Spark.

The package turns a delivery log of river monitoring readings into clean
samples, tests them against fixed and seasonal guidelines, scores every
site with a water quality index over rolling three-calendar-year windows,
attributes the lost points to parameters, and builds ranking,
distribution and trend tables.  Every operator is a lazy
``DataFrame -> DataFrame`` function, so the whole job is one Catalyst plan
per output and runs unchanged from a laptop to a cluster.
"""

__all__ = ["settings", "schemas"]

__version__ = "0.2.0"
