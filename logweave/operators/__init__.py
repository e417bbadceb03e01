"""Relational building blocks shared by the jobs: rankings, the range join and parse quarantines."""
