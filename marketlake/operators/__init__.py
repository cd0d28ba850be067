"""DataFrame -> DataFrame transformations. None of them collects data rows to the driver."""
