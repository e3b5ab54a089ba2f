"""Reports over order lines, master data and events. Each report takes and returns DataFrames.

Accepted lines come from `get_accepted_lines`, validated lines are silver lines after validation, and
cleaned events come from `clean_events`. Other inputs are raw source rows with string columns.
"""
