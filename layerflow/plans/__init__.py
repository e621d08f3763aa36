"""Build flow specs from control files and run them to load tables."""
