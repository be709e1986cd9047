"""Audited Bronze, Silver and Gold layers for taxi trips, with reports, streams and models."""

from tripledger.config import Period, SilverPolicy
from tripledger.session import build_session
from tripledger.sources.warehouse import Warehouse

__all__ = ["Period", "SilverPolicy", "Warehouse", "build_session"]
