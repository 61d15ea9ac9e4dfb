"""Structured Streaming jobs over the rating event stream.

Every job reads a folder of event files with the declared event schema,
keeps its progress in a checkpoint folder, and writes its output so that a
restart after a stop neither loses nor repeats work.  A record with action
``heartbeat`` carries only an event time: it advances event time (closing
windows and sessions) and is never counted.
"""
