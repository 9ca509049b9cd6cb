"""Help-desk and call-centre reporting on Apache Spark."""

__version__ = "0.1.0"
