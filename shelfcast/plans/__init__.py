"""Jobs that read inputs, apply operators, and write tables and reports to an output directory."""
