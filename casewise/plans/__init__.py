"""Jobs: each composes sources, operators and sinks into one Spark plan per output."""
