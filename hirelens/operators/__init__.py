"""DataFrame transforms that build and maintain the star schema, and their shared helpers."""
