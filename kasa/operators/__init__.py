"""DataFrame -> DataFrame operators: cleaning, reports, series, evaluation, forecasting."""
