"""laptrace: race telemetry analytics on Spark.

Raw long-format car telemetry becomes a 1 Hz control-signal series and per-lap
features; laps are scored for cognitive load and focus, alerted on, labelled,
modelled and compared with each driver's own baseline.  Every step is a
DataFrame -> DataFrame function, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
