"""Spark catalogue, circulation and analytics jobs for a lending library."""

from lendhall.library import Append, Change, Library, Merge
from lendhall.session import build_session
from lendhall.sources.snapshots import open_library, save_library

__all__ = ["Append", "Change", "Library", "Merge", "build_session"]
