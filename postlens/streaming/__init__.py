"""The message feed read as a stream, with checkpointed idempotent sinks."""
