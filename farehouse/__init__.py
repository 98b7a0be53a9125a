"""A PySpark data warehouse for taxi trips and zone demand, built from monthly trip files."""

__version__ = "0.1.0"
