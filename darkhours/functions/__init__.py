"""Column expressions shared by the operators. Each takes column names and returns a Column."""
