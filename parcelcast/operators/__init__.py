"""Operators of the regression workflow, each a DataFrame function or ml stage."""
