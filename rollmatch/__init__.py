"""Link contact lists to a voter registry with Apache Spark."""

from rollmatch.rules import LinkRules

__all__ = ["LinkRules"]
