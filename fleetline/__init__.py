"""Last-mile delivery analytics on Spark: rider capacity plans and weekly terminal reports."""
