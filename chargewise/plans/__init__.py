"""Models, analyses, quality rules and history views of the warehouse."""
