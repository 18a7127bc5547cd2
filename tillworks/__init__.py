"""Tillworks: clean, validate and load a web shop's raw exports into a sales warehouse."""

from tillworks.plans.shop import Shop
from tillworks.settings import Settings
from tillworks.storage.tables import Warehouse

__all__ = ["Settings", "Shop", "Warehouse"]
