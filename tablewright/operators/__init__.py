"""Generic DataFrame operators: ids, duplicates, dimensions, joins, integrity checks, profiles."""
