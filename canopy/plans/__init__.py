"""The panel jobs: fact builds, views, tools, checks, revisions, rebuild."""
