"""Simulate a job crash after files are written but before the version is published."""

from unittest.mock import patch

from barledger.storage.table import Table
from barledger.storage.versions import VersionLog


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_publishing(target: Table | VersionLog):
    versions = target.versions if isinstance(target, Table) else target
    return patch.object(versions, "publish", side_effect=SimulatedCrash)
