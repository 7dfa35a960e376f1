"""Models trained on log data: detectors, forecasts, load profiles and message templates."""
