"""DataFrame operators: delivery, changelog reduction, joins and reports."""
