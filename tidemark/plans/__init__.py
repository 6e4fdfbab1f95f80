"""Jobs that run operators against a warehouse. Each is safe to rerun after an interruption."""
