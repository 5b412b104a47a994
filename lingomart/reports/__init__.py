"""Reports on login activity and profile changes, computed exactly or estimated from sketches."""
