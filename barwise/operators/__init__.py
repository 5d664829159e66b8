"""DataFrame -> DataFrame operators over bars, forecasts and agent logs."""
