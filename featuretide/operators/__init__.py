"""DataFrame operators shared by the reports, batch jobs and streaming jobs."""
