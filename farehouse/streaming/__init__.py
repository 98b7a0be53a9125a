"""Structured Streaming jobs over the landing folder.

Each job stores its checkpoint and tables in its own folder. `catch_up` processes the files that
have arrived since the last call and then stops, so a job can be run on a schedule and safely restarted.
"""
