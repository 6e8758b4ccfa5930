"""DataFrame-to-DataFrame building blocks of the scorecard jobs."""
