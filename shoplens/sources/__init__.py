"""Raw table schemas, readers, writers and feed merges."""
