"""Column expressions shared by the operators: strict parsing, splitting, labels, task parameters."""
