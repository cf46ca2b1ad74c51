"""Wearcast estimates the remaining useful life of each machine in a fleet.

A *unit* is a monitored machine. It reports one reading per operating *cycle* across several *channels*,
and ``rul`` is its remaining useful life in cycles. ``wearcast.plans`` and ``wearcast.streaming``
contain the batch and streaming jobs; the other packages provide their shared components.
"""

__version__ = "0.1.0"
