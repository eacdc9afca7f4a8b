"""DataFrame -> DataFrame building blocks of the matching engine."""
