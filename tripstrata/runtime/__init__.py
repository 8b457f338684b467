"""The session, the file system and the scratch space that every job runs on."""
