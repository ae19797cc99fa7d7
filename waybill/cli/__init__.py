"""Command-line interface. Each command wraps one library function and exposes its parameters as options."""
