"""DataFrame -> DataFrame operators of the price pipeline and its reports."""
