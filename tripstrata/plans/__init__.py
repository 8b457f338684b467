"""Jobs that inspect monthly files, build the raw layer and keep it up to date."""
