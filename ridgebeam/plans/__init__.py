"""End-to-end jobs that combine operators, write their outputs and are safe to rerun."""
