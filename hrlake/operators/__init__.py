"""DataFrame -> DataFrame building blocks. None of them creates a session."""
