"""racestar: a Spark-native pipeline that turns raw race-result records into a checked star schema.

The library is built from small DataFrame operators (parsing, keying, joining, profiling,
auditing) that compose into the bronze -> silver -> gold refresh of endurance-race results,
its analytical views and reports, and an incremental (Structured Streaming) feed loader.
Everything runs as Spark SQL / DataFrame plans; no per-row Python runs on the hot path.
"""

__version__ = "0.1.0"
