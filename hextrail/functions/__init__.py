"""Column expressions: polylines, grids, tokens, time and seeded draws. None runs a job."""
