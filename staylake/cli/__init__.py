"""Command-line interface. Each job is a function whose parameters define its command's options."""
