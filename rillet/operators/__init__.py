"""DataFrame -> DataFrame operators. None collects data rows to the driver."""
