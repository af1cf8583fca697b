"""Complete jobs: examination script, dashboard start-up, incremental loads."""
