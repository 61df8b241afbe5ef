"""birdstream: Spark jobs for streams and archives of JSON social-media posts.

The package reads a topic archive (or a live topic), selects posts by tracked
terms and by the author's follower count, sets malformed records aside, routes
delete notices, keeps a last-write-wins document index, exports typed records
as JSON envelopes or Avro, and keeps running word counts.  Every job is a
DataFrame or Structured Streaming plan, so the same operators serve a batch
backfill and a checkpointed stream.
"""

from birdstream.session import build_session, prepare

__all__ = ["build_session", "prepare"]
