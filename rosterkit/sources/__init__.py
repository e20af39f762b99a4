"""Reading the team tables and writing the planning outputs."""
