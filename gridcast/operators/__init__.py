"""Series operators: DataFrame in, DataFrame out, keyed by any list of series keys."""
