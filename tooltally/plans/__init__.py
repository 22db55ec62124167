"""The daily table as one plan, the jobs that write it, and the named reports."""
