"""Jobs that combine sources, transforms and sinks: the detection pack, alert
tables, tuning comparisons, compaction and the per-job entry points."""
