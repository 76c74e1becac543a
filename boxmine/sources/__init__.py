"""Data sources and sinks: tables, documents, topics and list stores."""
