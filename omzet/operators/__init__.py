"""Report operators: each takes typed tables and returns a lazy DataFrame."""
