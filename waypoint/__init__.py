"""waypoint: multi-touch marketing attribution on Spark.

The library turns a nested web-analytics event export into an activity
stream, visitor identities, four attribution models and user and channel
summaries, all as DataFrame -> DataFrame operators that Spark plans and
distributes.  See README.md for the layer diagram and how to run it.
"""

__version__ = "0.1.0"
