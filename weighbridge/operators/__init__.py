"""DataFrame transformations shared by the reports, jobs and streams."""
