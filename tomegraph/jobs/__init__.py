"""Job entry points called by the CLI. They read from and write to the given paths."""
