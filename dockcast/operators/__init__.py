"""DataFrame-to-DataFrame operators. None of them does I/O or collects rows."""
