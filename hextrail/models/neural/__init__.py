"""Neural models of hidden cells. Their weights are tables, and NumPy does the arithmetic inside the tasks."""
