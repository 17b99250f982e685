"""Column expressions shared by the operators, and the SQL function surface."""
