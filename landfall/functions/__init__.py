"""Column-expression helpers shared by the readers and jobs."""
