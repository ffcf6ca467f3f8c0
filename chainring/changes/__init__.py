"""Tables maintained from the order change log (CDC), which may have late or duplicate records."""
