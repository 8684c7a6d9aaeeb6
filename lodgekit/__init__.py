"""lodgekit: lodging inventory and booking analytics on Spark.

Functions from DataFrames to DataFrames for room search with member pricing,
first-come booking admission, occupancy reporting, review statistics,
validated catalog maintenance and booking-event streams. Job entry points
that read a folder of tables live in ``lodgekit.plans``; streaming jobs in
``lodgekit.streaming``.
"""

__version__ = "0.1.0"
