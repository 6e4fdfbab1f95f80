"""Point-in-time (PIT) and sequence-numbered (SNOPIT) snapshot tables on Spark."""

from tidemark.model import ACCOUNT, EntitySpec, Satellite

__all__ = ["ACCOUNT", "EntitySpec", "Satellite"]
__version__ = "0.1.0"
