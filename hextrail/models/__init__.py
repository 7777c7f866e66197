"""Models that predict masked cells or points, with their training, validation and persistence."""
