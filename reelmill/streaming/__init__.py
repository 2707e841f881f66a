"""Structured Streaming jobs for the critic review feed.

Each job takes the message stream and a `Outlet`, starts its query, and returns a `LiveTable`. Event time is always
`msg_time`. When restarted with the same sink, a job resumes without data loss or duplicates.
"""
