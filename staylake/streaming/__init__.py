"""Streaming jobs that read from a table or a landing folder.

Each ``start_*`` function takes a :class:`Subscription`, starts a streaming query and returns it.
All queries resume from their checkpoint, and replaying a batch is idempotent.
"""

from staylake.streaming.subscription import Subscription, finish

__all__ = ["Subscription", "finish"]
