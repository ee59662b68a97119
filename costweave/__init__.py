"""Cloud-billing analytics on Spark: load exports, allocate cost, detect spikes and raise alerts."""

__version__ = "0.2.0"
