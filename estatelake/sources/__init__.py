"""Raw source readers, maintained table specs, versioned storage and remote-service connectors."""
