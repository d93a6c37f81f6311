"""Reading landed data and writing versioned, catalog-registered tables."""
