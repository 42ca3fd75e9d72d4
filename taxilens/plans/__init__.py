"""The analyses: functions from typed DataFrames to result DataFrames."""
