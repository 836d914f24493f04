"""Structured Streaming loaders, sinks and stateful operators.

Every streaming query here needs a checkpoint location, so a restart resumes
from the saved offsets and state instead of replaying the topic.
"""
