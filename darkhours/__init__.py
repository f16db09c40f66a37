"""Power-outage analytics on Spark: detect service areas performing worse than their own baseline."""

from darkhours.operators.reports.queue import QueueRequest
from darkhours.plans.aggregate import rebuild_indicators
from darkhours.plans.archive import Archive
from darkhours.plans.backfill import backfill, publish_results
from darkhours.plans.detect import redetect
from darkhours.plans.history import ReleaseHistory
from darkhours.plans.ingest import ingest
from darkhours.plans.integrity import audit
from darkhours.plans.notify import notify
from darkhours.plans.profile import profile
from darkhours.plans.reports import Reports
from darkhours.plans.stored import StoredHistory
from darkhours.rules import Rules
from darkhours.session import session_builder
from darkhours.sources.releases import read_release, read_releases
from darkhours.sources.states import read_state_prefixes
from darkhours.sources.store import Store

__all__ = [
    "Archive",
    "QueueRequest",
    "ReleaseHistory",
    "Reports",
    "Rules",
    "Store",
    "StoredHistory",
    "audit",
    "backfill",
    "ingest",
    "notify",
    "profile",
    "publish_results",
    "read_release",
    "read_releases",
    "read_state_prefixes",
    "rebuild_indicators",
    "redetect",
    "session_builder",
]
