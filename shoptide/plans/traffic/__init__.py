"""Shop traffic metrics: page view and visitor counts, estimates and forecasts."""
