"""End-to-end jobs built from the operators, and the command-line entry point."""
