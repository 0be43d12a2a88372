"""Raw schemas, readers, writers and durable storage of versioned tables."""
