"""DataFrame -> DataFrame building blocks of the trend engine."""
