"""DataFrame -> DataFrame operators: typing, validation, keyed selection, joins and aggregates."""
