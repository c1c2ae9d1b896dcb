"""Jobs that compose the operators and write to a warehouse. Every job is safe to rerun."""
