"""Set-at-a-time operators: filters, aggregates, schema conformance, constraints, snapshots and keyed stores."""
