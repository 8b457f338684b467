"""Structured Streaming jobs that incrementally update tables as trip files arrive."""
