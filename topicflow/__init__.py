"""topicflow: keyed event-record processing on Spark DataFrames.

The library turns raw topic dumps (key and value bytes with topic, partition,
offset and record time) into typed records, validates and normalizes them,
re-keys and routes them by ordered rules, and correlates two record streams by
key within an event-time window. Every job is a plain DataFrame transform, so the
same code runs over batch tables and Structured Streaming sources.
"""

__version__ = "0.1.0"
