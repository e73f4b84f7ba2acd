"""stratus: a Spark-native engine for streams of weather observations.

Operators (``stratus.operators``) are DataFrame-to-DataFrame functions that serve batch and
streaming input alike; ``stratus.functions`` holds the column expressions they are built from;
``stratus.sources`` reads and writes the topic, the lake and stored tables; ``stratus.streaming``
runs the Structured Streaming jobs; ``stratus.plans`` composes them into the named jobs.
"""
