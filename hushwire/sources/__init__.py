"""Sources and sinks: topic dumps, outbox tables and record archives."""
