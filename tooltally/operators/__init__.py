"""DataFrame operators of the daily and weekly tool reports and their checks."""
