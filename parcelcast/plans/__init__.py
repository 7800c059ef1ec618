"""End-to-end jobs driven by a job spec."""
