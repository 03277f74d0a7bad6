"""Badge-access, attendance and account-directory analytics on Apache Spark."""

__version__ = "0.1.0"
