"""Column expressions shared by the operators: money, time, JSON, ranking."""
