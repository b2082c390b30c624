"""Column expressions shared by the operators: parsing, metrics, devices, time."""
