"""Domain-agnostic DataFrame operators that Spark lacks. None requires all rows of a key to fit in one task."""
