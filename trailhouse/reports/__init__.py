"""Reports for athletes and their coach: training, rankings, gear wear and coaching requests."""
