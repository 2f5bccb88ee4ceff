"""DataFrame -> DataFrame building blocks; each works on batch and streaming input where it can."""
