"""skyway: a Spark-native flight-delay data lake.

Raw CSV uploads (bronze) are cleaned into typed, deduplicated flights (silver),
summarised into gold tables and answered by business queries. Everything is
expressed with the DataFrame API so Catalyst plans the work and the cluster
scales it.
"""

__version__ = "0.1.0"
