"""Column expressions shared by the operators (JSON, time, user agents, codes)."""
