"""DataFrame-to-DataFrame operators: current rows, joins, flattening, checks, scores, reports."""
