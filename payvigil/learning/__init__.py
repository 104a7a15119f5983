"""Models fitted on historical data: signal weights, calibration, fraud models and user segments."""
