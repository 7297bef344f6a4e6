"""Table dependencies and the jobs that build the tables in dependency order."""
