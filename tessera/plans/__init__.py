"""The analyses: functions from DataFrames to a DataFrame. They read nothing and trigger no action."""
