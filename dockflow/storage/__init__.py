"""Storage for results and intermediate tables. This package deletes only its own staging files."""
