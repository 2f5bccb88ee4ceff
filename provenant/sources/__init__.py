"""Readers for the topic, the watched folder, the versioned dataset and the lineage store."""
