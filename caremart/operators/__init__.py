"""Generic DataFrame operators: filters, joins, checks, history, sketches, scans."""
