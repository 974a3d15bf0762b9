"""auditlens: threat detections and log analytics over cloud audit trails, on Spark.

The package reads trail logs (decoded tables, raw ``{"Records": [...]}``
JSON objects and delivery notifications), runs six ATT&CK-mapped detections
and a set of profiling, history and streaming jobs, and writes findings.
Every job is a DataFrame transform so Catalyst plans it and the same code
runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
