"""DataFrame operators.  Each takes DataFrames and column names and returns a
DataFrame; none collects rows to the driver or writes files.  ``by`` is a list
of series keys (possibly empty) that every grouped, ordered or joined operator
partitions on."""
