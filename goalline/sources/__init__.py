"""Landing tables, the raw layer and file sinks."""
