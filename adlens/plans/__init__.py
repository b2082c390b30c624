"""Reports over stored tables, and the jobs that write them to sinks."""
