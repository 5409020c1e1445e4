"""Road-camera speed enforcement on Spark.

Cameras report plate, time and speed. This package loads the camera and vehicle registries,
detects speeding at a camera and between adjacent cameras, maintains a daily ledger of
violations per plate, and reports on both the ledger and the traffic.
"""

__version__ = "0.1.0"
