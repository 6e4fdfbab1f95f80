"""Table schemas, input readers and the warehouse that jobs write to."""
