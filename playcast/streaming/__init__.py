"""File-based streaming sources and durable table sinks."""
