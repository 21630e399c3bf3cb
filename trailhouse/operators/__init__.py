"""Table-agnostic DataFrame operators that stay distributed even when one key holds most of the rows."""
