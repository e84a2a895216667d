"""DataFrame operators: columns, rules, joins, reshaping, aggregates, intervals and runs."""

from . import aggregates, intervals, joins, reshape, rules, runs

__all__ = ["aggregates", "intervals", "joins", "reshape", "rules", "runs"]
