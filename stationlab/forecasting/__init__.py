"""Temperature forecasts by kernel regression over distance, season and time of day."""
