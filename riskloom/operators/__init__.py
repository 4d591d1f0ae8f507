"""DataFrame -> DataFrame operators of the price, return and risk pipeline."""
