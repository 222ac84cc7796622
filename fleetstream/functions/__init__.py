"""Column expressions shared by the fleet jobs."""
