"""Business rules, settlement and audits for keyed tables and event logs, built on PySpark."""

__version__ = "0.1.0"
