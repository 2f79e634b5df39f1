"""Generic DataFrame operators: filters, keyed merges, neighbour windows, type-2
history, snapshots and data checks. They take column names as arguments and know
nothing about the commerce tables."""
